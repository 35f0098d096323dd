"""Corrections: a second delivery of yearly files restates the history and its insights.

The history and the insights live in one folder of versioned tables, both by
year, so a restated year and its insights switch to their new version at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.functions.columns import packed_order, year_of
from stockyard.operators import history as history_ops
from stockyard.operators import landing
from stockyard.operators.insights import annual_insights, insights_table_rows
from stockyard.operators.joins import one_row
from stockyard.plans.refresh import HISTORY_COLUMNS, HISTORY_TABLE_SCHEMA
from stockyard.schemas import NUMERIC_COLUMNS
from stockyard.session import new_work_dir, read_table
from stockyard.sources.versions import Change, read_current

KEY = ["stock_symbol", "date"]
GROUP = ["stock_symbol", "year"]


def _insights(bars: DataFrame) -> DataFrame:
    return annual_insights(bars, packed_order("date", "row_id"))


def start_store(spark: SparkSession, bars: DataFrame, folder: str) -> None:
    """Store a history and the insights of all its years."""
    bars = bars.select(*HISTORY_COLUMNS).withColumn("year", year_of("date"))
    change = Change(spark, folder)
    change.replace("history", bars, by="year")
    change.replace("insights", insights_table_rows(_insights(bars)), by="year")
    change.commit()


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_current(spark, folder, "history", HISTORY_TABLE_SCHEMA, by="year").drop("run")


def stored_insights(spark: SparkSession, folder: str) -> DataFrame:
    schema = insights_table_rows(_insights(spark.createDataFrame([], HISTORY_TABLE_SCHEMA))).schema
    columns = [c for c in schema.names if c != "year"]
    by_year = StructType([*[schema[c] for c in columns], schema["year"]])
    return read_current(spark, folder, "insights", by_year, by="year").select(*schema.names)


def restate(spark: SparkSession, cleaned: DataFrame, folder: str) -> DataFrame:
    """Bring redelivered, cleaned bars into the stored history; returns what changed per symbol and year.

    A bar replaces every stored row with its symbol and date; of several
    redelivered ones the last by file and line counts.  It takes over the
    smallest row_id of the rows that it replaces, so applying the same files again finds
    nothing to change, and nothing is written.
    """
    lines = history_ops.ordered_lines(cleaned).checkpoint()
    last = lines.groupBy(*KEY).agg(F.max("_line_order").alias("_line_order"))
    bars = lines.join(last.select("_line_order"), "_line_order", "left_semi").withColumn("year", year_of("date"))
    stored = stored_history(spark, folder)
    old = stored.where(F.col("year").isin(history_ops.batch_years(lines)))
    known = old.join(bars.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(
        F.min("row_id").alias("_row_id"), F.count("*").alias("_copies"), F.min(F.struct(*NUMERIC_COLUMNS)).alias("_stored")
    )
    new = bars.join(known, KEY, "left").crossJoin(one_row(history_ops.max_row_id(stored))).select(
        F.coalesce("_row_id", F.col("_max_row_id") + F.col("_line_order")).alias("row_id"),
        *[c for c in HISTORY_COLUMNS if c != "row_id"],
        "year",
        F.col("_copies").isNotNull().alias("_replaces"),
        ((F.col("_copies") == 1) & F.col("_stored").eqNullSafe(F.struct(*NUMERIC_COLUMNS))).alias("_same"),
    ).checkpoint()

    touched = new.groupBy(*GROUP).agg(
        F.count_if("_replaces").alias("replaced_bars"), F.count_if(~F.col("_replaces")).alias("added_bars")
    )
    kept = old.join(new.select(*KEY), KEY, "left_anti")
    restated = kept.unionByName(new.drop("_replaces", "_same"))
    sides = [_insights(side.join(touched, GROUP, "left_semi")) for side in (old, restated)]
    changed = [r[0] for r in new.where("_same IS NULL OR NOT _same").select("year").distinct().collect()]
    if changed:
        in_changed = F.col("year").isin(changed)
        insights = stored_insights(spark, folder).where(in_changed).join(touched, GROUP, "left_anti")
        change = Change(spark, folder)
        change.replace("history", restated.where(in_changed), by="year")
        change.replace("insights", insights.unionByName(insights_table_rows(sides[1]).where(in_changed)), by="year")
        change.commit()
    before, after = (
        side.select(*GROUP, F.col("annual_avg_price").alias(f"{name}_avg_price"), F.col("annual_cumulative_return").alias(f"{name}_cumulative_return"))
        for name, side in zip(("old", "new"), sides)
    )
    return touched.join(before, GROUP, "left").join(after, GROUP, "left").select(
        *GROUP, "replaced_bars", "added_bars", "old_avg_price", "new_avg_price", "old_cumulative_return", "new_cumulative_return"
    )


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history with the landed files appended, then restate it by the redelivered ones."""
    folder = new_work_dir(spark, "restated")
    stored = read_table(spark, data_dir, "bar_history").select(*HISTORY_COLUMNS)
    landed = landing.clean_yearly_files(read_table(spark, data_dir, "landing_lines")).checkpoint()
    start_store(spark, stored.unionByName(history_ops.appended_bars(landed, stored).select(*HISTORY_COLUMNS)), folder)
    return restate(spark, landing.clean_yearly_files(read_table(spark, data_dir, "redelivered_lines")), folder)
