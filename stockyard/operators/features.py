"""Per-bar features and the annual model features and label.

Row features: intraday range, intraday return and day-over-day volume change
(after a forward fill of volume); the label series is the running sum of
day-over-day adjusted-close returns over a symbol's whole history.  The
ordered steps use the range-partitioned scans of ``stockyard.operators.scan``,
so a hot symbol, or the whole-table variant, never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import null_double, is_infinite, nan_to_null, year_of
from stockyard.operators.scan import FRAME_ROWS, SortedRows, fill_forward, moving_frames, running_max, running_sum, sort_rows
from stockyard.schemas import FEATURE_COLUMNS, LABEL_COLUMN, PRICE_COLUMNS


def zero_if_missing(c: Column) -> Column:
    """Null and NaN become 0; infinities stay."""
    return F.coalesce(F.nanvl(c, null_double()), F.lit(0.0))


def ratio_change(value: Column, previous: Column) -> Column:
    """value / previous - 1, or 0 when the divisor is null or zero."""
    return zero_if_missing(F.when(previous != 0, value.cast("double") / previous.cast("double") - 1))


def intraday_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "price_range": zero_if_missing(F.col("high") - F.col("low")),
            "daily_return": zero_if_missing(F.try_divide(F.col("close") - F.col("open"), F.col("open"))),
        }
    )


def volume_change(rows: SortedRows) -> SortedRows:
    """Fill volume forward, then compare it with the previous row's volume."""
    filled = fill_forward(rows, ["volume"])
    change = ratio_change(F.col("volume_filled"), F.col("volume_prev"))
    return filled.with_frame(filled.frame.withColumn("volume_change", change).drop("volume_filled", "volume_prev"))


def _table_order(history: DataFrame, tiebreak: str, partitions: int | None) -> SortedRows:
    """The whole history as one sequence: by year, symbol, date and tie-break."""
    return sort_rows(history.withColumn("_year", F.year("date")), [], ["_year", "stock_symbol", "date", tiebreak], partitions)


def daily_features(
    history: DataFrame, tiebreak: str = "row_id", whole_table: bool = False, partitions: int | None = None
) -> DataFrame:
    """Add price_range, daily_return and volume_change to every history row.

    Per symbol by default, in (date, tiebreak) order.  With ``whole_table``
    the fill and the previous row run over one sequence ordered by
    (year, stock_symbol, date, tiebreak), across symbols.
    """
    rows = intraday_columns(history)
    if whole_table:
        return volume_change(_table_order(rows, tiebreak, partitions)).rows().drop("_year")
    return volume_change(sort_rows(rows, ["stock_symbol"], ["date", tiebreak], partitions)).rows()


def _returns(rows: SortedRows, fills: Sequence[str] = ()) -> SortedRows:
    """Fill ``_adj`` and the other columns in one pass; add day_return and its running sum."""
    filled = fill_forward(rows, ["_adj", *fills])
    day_return = ratio_change(F.col("_adj_filled"), F.col("_adj_prev"))
    with_return = filled.frame.withColumn("day_return", day_return).drop("_adj", "_adj_filled", "_adj_prev")
    return running_sum(filled.with_frame(with_return), "day_return", "cumulative_return")


def cumulative_return(history: DataFrame, tiebreak: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Add day_return and cumulative_return (running, never reset) per symbol."""
    rows = history.withColumn("_adj", nan_to_null("adj_close"))
    return _returns(sort_rows(rows, ["stock_symbol"], ["date", tiebreak], partitions)).rows()


def moving_averages(
    history: DataFrame, spans: Sequence[int] = (50, 200), partitions: int | None = None, frame_rows: int = FRAME_ROWS
) -> DataFrame:
    """Per symbol and day the close and its mean over the latest ``spans`` days, as ma_<span>.

    Days without a close do not count; of several rows for a day the one with
    the greatest row_id does.  An average is null until there are enough days.
    """
    closes = history.select("stock_symbol", "date", "row_id", nan_to_null("close").alias("close")).where("close IS NOT NULL")
    days = closes.groupBy("stock_symbol", "date").agg(F.max_by("close", "row_id").alias("close"))
    in_order = sort_rows(days, ["stock_symbol"], ["date"], partitions)
    rows, window, own = moving_frames(in_order, max(spans) - 1, frame_rows)
    means = {f"ma_{n}": F.when(F.col("_place") >= n, F.avg("close").over(window.rowsBetween(1 - n, 0))) for n in spans}
    return rows.withColumns(means).where(own).select("stock_symbol", "date", "close", *means)


def max_drawdown(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per symbol the deepest fall of adj_close from an earlier peak, with the days of peak, trough and recovery.

    Only finite prices above 0 on dated rows count; of several rows for a day
    the one with the greatest row_id does.  The three days are null for a
    symbol that never fell, and the recovery is null until it happens.
    """
    priced = history.where("stock_symbol IS NOT NULL AND date IS NOT NULL AND adj_close > 0")
    priced = priced.where(~F.isnan("adj_close") & ~is_infinite("adj_close"))
    days = priced.groupBy("stock_symbol", "date").agg(F.max_by("adj_close", "row_id").alias("price"))
    days = days.withColumn("_day", F.struct("price", "date"))
    in_order = running_max(sort_rows(days, ["stock_symbol"], ["date"], partitions), "_day", "peak").rows()
    fall = F.struct((F.col("price") / F.col("peak.price") - 1).alias("depth"), "date", "peak")
    deepest = in_order.groupBy("stock_symbol").agg(F.min(fall).alias("fall")).checkpoint()
    later = in_order.select("stock_symbol", "date", "price").join(deepest.where("fall.depth < 0"), "stock_symbol")
    recovered = later.where("date > fall.date AND price >= fall.peak.price").groupBy("stock_symbol").agg(F.min("date").alias("recovery_date"))
    fell = F.col("fall.depth") < 0
    return deepest.join(recovered, "stock_symbol", "left").select(
        "stock_symbol",
        F.col("fall.depth").alias("max_drawdown"),
        F.when(fell, F.col("fall.peak.date")).alias("peak_date"),
        F.when(fell, F.col("fall.date")).alias("trough_date"),
        "recovery_date",
    )


def annual_features(rows: DataFrame, group: Sequence[str], label_order: Column | None = None) -> DataFrame:
    """Nine annual features per group (and the label when ``label_order`` is given).

    Means of the prices, volume and price_range and sums of daily_return and
    volume_change, with null and NaN counted as 0.
    """
    aggs = [F.avg(zero_if_missing(F.col(c).cast("double"))).alias(c) for c in PRICE_COLUMNS + ["volume"]]
    aggs += [
        F.avg("price_range").alias("price_range"),
        F.sum("daily_return").alias("daily_return"),
        F.sum("volume_change").alias("volume_change"),
    ]
    keyed = rows.withColumn("year", year_of("date"))
    if label_order is not None:
        keyed = keyed.withColumn("_label_order", label_order)
        aggs.append(F.max_by("cumulative_return", "_label_order").alias(LABEL_COLUMN))
    return keyed.groupBy(*group, "year").agg(*aggs)


def finite_rows(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed values are all finite (not null, NaN or infinite)."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & ~is_infinite(c)
    return features.where(ok)


def _labelled_rows(history: DataFrame, whole_table: bool, partitions: int | None) -> DataFrame:
    """History rows with daily_return, volume_change and cumulative_return.

    Per symbol, the volume fill, the adjusted-close fill and the running sum
    share one sort.
    """
    rows = intraday_columns(history)
    if whole_table:
        rows = volume_change(_table_order(rows, "row_id", partitions)).rows().drop("_year")
    rows = rows.withColumn("_adj", nan_to_null("adj_close"))
    in_order = sort_rows(rows, ["stock_symbol"], ["date", "row_id"], partitions)
    if whole_table:
        return _returns(in_order).rows()
    change = ratio_change(F.col("volume_filled"), F.col("volume_prev"))
    return _returns(in_order, ["volume"]).rows().withColumn("volume_change", change)


def training_features(history: DataFrame, whole_table: bool = False, partitions: int | None = None) -> DataFrame:
    """Annual features and label per (stock_symbol, year) of the history."""
    labelled = _labelled_rows(history, whole_table, partitions)
    annual = annual_features(labelled, ["stock_symbol"], F.struct("date", "row_id"))
    annual = annual.select("stock_symbol", "year", *FEATURE_COLUMNS, LABEL_COLUMN)
    return finite_rows(annual, FEATURE_COLUMNS + [LABEL_COLUMN])
