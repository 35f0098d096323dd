"""Jobs that derive bar features and model inputs from the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import features
from stockyard.session import read_table


def history_daily_features(spark: SparkSession, data_dir: str, whole_table: bool = False) -> DataFrame:
    history = read_table(spark, data_dir, "bar_history")
    rows = features.daily_features(history, whole_table=whole_table)
    return rows.select("row_id", "stock_symbol", "date", "price_range", "daily_return", "volume_change")


def history_daily_features_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_daily_features(spark, data_dir, whole_table=True)


def history_cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "bar_history")
    rows = features.cumulative_return(history)
    return rows.select("row_id", "stock_symbol", "date", "day_return", "cumulative_return")


def history_training_features(spark: SparkSession, data_dir: str, whole_table: bool = False) -> DataFrame:
    history = read_table(spark, data_dir, "bar_history")
    return features.training_features(history, whole_table=whole_table)


def history_training_features_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_training_features(spark, data_dir, whole_table=True)


def history_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-day and 200-day moving averages of every symbol's close."""
    return features.moving_averages(read_table(spark, data_dir, "bar_history"))


def history_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's deepest fall over its whole history."""
    return features.max_drawdown(read_table(spark, data_dir, "bar_history"))
