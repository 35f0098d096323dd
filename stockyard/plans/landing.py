"""Jobs over the landed CSV files (the landing_lines table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import packed_order
from stockyard.operators import features, history, landing
from stockyard.operators.insights import annual_insights
from stockyard.operators.joins import one_row
from stockyard.operators.scan import sort_rows
from stockyard.schemas import FEATURE_COLUMNS, RAW_BARS
from stockyard.session import new_work_dir, read_table
from stockyard.sources.versions import Change, read_current


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    csv = _lines(spark, data_dir).where(F.col("source_file").endswith(".csv"))
    return landing.header_checks(csv).drop("header")


def clean_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.clean_yearly_files(_lines(spark, data_dir))


def clean_landed_files_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.clean_yearly_files(_lines(spark, data_dir), per_symbol=False)


def null_counts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.null_counts(_lines(spark, data_dir))


def bulk_load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that the raw table can store, with new ids above the stored ones."""
    loaded, _ = bulk_load(_lines(spark, data_dir), read_table(spark, data_dir, "stock_bars_raw"))
    return loaded


def bulk_load(lines: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (loaded rows, quarantined lines with a reason).

    ``id`` is the stored maximum plus the line's unique line_id, offset so
    the smallest export line gets maximum + 1: unique and above every stored
    id without numbering rows one by one.
    """
    parsed = landing.parse_exports(lines)
    stored = one_row(raw.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id")))
    first = one_row(parsed.agg(F.min("line_id").alias("_min_line_id")))
    loaded = (
        parsed.where("complete")
        .crossJoin(stored)
        .crossJoin(first)
        .select(
            (F.col("_max_id") + F.col("line_id") - F.col("_min_line_id") + 1).alias("id"),
            "source_file",
            "line_no",
            "date",
            "open",
            "high",
            "low",
            "close",
            "adj_close",
            "volume",
            "file_name",
        )
    )
    quarantine = parsed.where(~F.col("complete")).select("source_file", "line_no", quarantine_reason().alias("reason"))
    return loaded, quarantine


def quarantine_reason() -> Column:
    """The first rule an export line breaks, in the order the load checks them."""
    return (
        F.when(~F.col("fields_match"), F.lit("field_count"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("file_name").isNull() | (F.col("file_name") == ""), F.lit("missing_file_name"))
        .otherwise(F.lit("missing_value"))
    )


def bulk_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data lines the raw table cannot store, each with one reason."""
    _, quarantine = bulk_load(_lines(spark, data_dir), read_table(spark, data_dir, "stock_bars_raw"))
    return quarantine


#: The stored raw table also says which line a loaded row came from.
LOADED_BARS = T.StructType([*RAW_BARS.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
QUARANTINE = "source_file STRING, line_no INT, reason STRING"


def start_raw_store(spark: SparkSession, raw: DataFrame, folder: str) -> None:
    """Store raw bars that did not come from landed files."""
    change = Change(spark, folder)
    change.add("raw_bars", raw.select(*RAW_BARS.names, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("line_no")))
    change.commit()


def load_exports(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Append loadable export lines to the stored raw table and quarantine the rest.

    Both become visible by one commit: a stop leaves neither.  Fails when there is no export file at all.
    """
    if landing.files_under(lines, landing.EXPORT_PREFIX).isEmpty():
        raise FileNotFoundError("no bulk-export CSV files to load")
    loaded, quarantine = bulk_load(lines, read_current(spark, folder, "raw_bars", LOADED_BARS))
    change = Change(spark, folder)
    change.add("raw_bars", loaded.select(*LOADED_BARS.names))
    change.add("quarantine", quarantine)
    change.commit()


def bulk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into a copy of the raw table and count each file's lines in table and quarantine."""
    folder = new_work_dir(spark, "bulk-load")
    lines = _lines(spark, data_dir)
    start_raw_store(spark, read_table(spark, data_dir, "stock_bars_raw"), folder)
    load_exports(spark, lines, folder)
    count = lambda rows, name: rows.groupBy("source_file").agg(F.count("*").alias(name))
    files = landing.files_under(lines, landing.EXPORT_PREFIX).groupBy("source_file")
    report = files.agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    report = report.join(count(read_current(spark, folder, "raw_bars", LOADED_BARS), "loaded"), "source_file", "left")
    report = report.join(count(read_current(spark, folder, "quarantine", QUARANTINE), "quarantined"), "source_file", "left")
    return report.na.fill(0, ["loaded", "quarantined"])


def write_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned yearly files as sorted CSV and read them back, rows numbered."""
    folder = new_work_dir(spark, "cleaned-files")
    lines = _lines(spark, data_dir)
    change = Change(spark, folder)
    checks = landing.header_checks(landing.files_under(lines, landing.YEARLY_PREFIX))
    landing.write_cleaned_files(change, landing.clean_yearly_files(lines), checks)
    change.commit()
    return landing.read_cleaned_files(spark, folder)


def scoring_features(spark: SparkSession, data_dir: str, file_order: bool = False) -> DataFrame:
    """Nine annual features, no label, of each cleaned yearly file on its own."""
    cleaned = landing.clean_yearly_files(_lines(spark, data_dir))
    return file_features(cleaned, file_order=file_order)


def file_features(cleaned: DataFrame, file_order: bool = False, partitions: int | None = None) -> DataFrame:
    """Scoring features per (source_file, stock_symbol, year); the lag restarts per file."""
    rows = features.intraday_columns(cleaned)
    if file_order:
        in_order = sort_rows(rows, ["source_file"], ["stock_symbol", "date", "line_no"], partitions)
    else:
        in_order = sort_rows(rows, ["source_file", "stock_symbol"], ["date", "line_no"], partitions)
    annual = features.annual_features(features.volume_change(in_order).rows(), ["source_file", "stock_symbol"])
    return annual.select("source_file", "stock_symbol", "year", *FEATURE_COLUMNS)


def scoring_features_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_features(spark, data_dir, file_order=True)


def file_only_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual insights of each cleaned yearly file alone, ties broken by line_no."""
    cleaned = landing.clean_yearly_files(_lines(spark, data_dir))
    return annual_insights(cleaned, packed_order("date", "line_no"), group_prefix=["source_file"])


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = landing.clean_yearly_files(_lines(spark, data_dir)).checkpoint()
    return history.appended_bars(cleaned, read_table(spark, data_dir, "bar_history"))


def history_append_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = landing.clean_yearly_files(_lines(spark, data_dir))
    return history.appended_bars_keep_duplicates(cleaned, read_table(spark, data_dir, "bar_history"))
