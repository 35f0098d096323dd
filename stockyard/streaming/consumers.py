"""Streaming consumers of the bar topic beyond year routing.

* ``land_history``: a year-partitioned history holding each (symbol, date)
  once, the first publication winning, kept by a keyed merge per batch.
* ``maintain_insights``: annual insights as a streaming aggregation (state per
  symbol and year, no watermark so late bars are accepted into their year),
  with each batch's updated rows merged into a year-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import nan_to_null
from stockyard.operators.insights import finish_annual_insights, insight_aggregates
from stockyard.schemas import NUMERIC_COLUMNS
from stockyard.streaming.merge import merge_by_year, merge_first_by_year, replace_keys
from stockyard.streaming.router import accepted_bars

HISTORY_KEY = ["stock_symbol", "date"]
HISTORY_ORDER = ["msg_ts", "topic_partition", "msg_offset"]
HISTORY_COLUMNS = ["stock_symbol", "date", *NUMERIC_COLUMNS, "year", "topic_partition", "msg_offset"]
HISTORY_SCHEMA = (
    "stock_symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
    "volume BIGINT, year INT, topic_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP"
)
INSIGHTS_SCHEMA = (
    "stock_symbol STRING, year INT, annual_avg_price DOUBLE, annual_volatility DOUBLE, annual_max_price DOUBLE, "
    "annual_min_price DOUBLE, price_range DOUBLE, avg_volume DOUBLE, days_price_up INT, days_price_down INT, "
    "annual_cumulative_return DOUBLE, annual_end_performance DOUBLE, last_traded_date DATE"
)


def land_history(spark: SparkSession, stream: DataFrame, history_dir: str, checkpoint: str, until_caught_up=True):
    """Land accepted bars into a history with one row per (stock_symbol, date)."""
    def merge(batch: DataFrame, epoch: int) -> None:
        merge_first_by_year(spark, batch, history_dir, HISTORY_SCHEMA, HISTORY_KEY, HISTORY_ORDER)

    writer = accepted_bars(stream).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, until_caught_up)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_dir).select(*HISTORY_COLUMNS)


def streaming_insights(stream: DataFrame) -> DataFrame:
    """The streaming aggregate of annual insights over accepted bars."""
    bars = accepted_bars(stream).select(
        "stock_symbol",
        "year",
        "date",
        nan_to_null("open").alias("open"),
        nan_to_null("close").alias("close"),
        F.col("volume").cast("double").alias("volume"),
        F.struct("date", "msg_ts", "topic_partition", "msg_offset").alias("_order"),
    )
    return finish_annual_insights(bars.groupBy("stock_symbol", "year").agg(*insight_aggregates()))


def maintain_insights(spark: SparkSession, stream: DataFrame, insights_dir: str, checkpoint: str, until_caught_up=True):
    """Keep a year-partitioned insights table current as bars arrive."""
    combine = replace_keys(["stock_symbol", "year"])

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_by_year(spark, batch, insights_dir, INSIGHTS_SCHEMA, combine)

    writer = (
        streaming_insights(stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, until_caught_up)


def read_insights(spark: SparkSession, insights_dir: str) -> DataFrame:
    columns = [f.strip().split(" ")[0] for f in INSIGHTS_SCHEMA.split(",")]
    return spark.read.parquet(insights_dir).select(*columns)


def _run(writer, until_caught_up: bool):
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
