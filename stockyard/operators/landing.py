"""Landed CSV files, held as one row per text line, parsed into bars.

Headers are line 1 of each file.  The per-file header table is small (one row
per file) and is joined to the data lines, so fields are matched by name
however a file orders its columns.  Parsing is column expressions only; the
forward fill is a scan per (file, symbol) over stretches of a file's lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import packed_order
from stockyard.functions.parsing import parse_date, parse_number, parse_volume, strip_line_end
from stockyard.operators.joins import small_side
from stockyard.operators.scan import fill_forward, numbered_rows, running_sum, sort_rows
from stockyard.schemas import BAR_COLUMNS, BARS, EXPORT_COLUMNS, NUMERIC_COLUMNS, PRICE_COLUMNS
from stockyard.sources.versions import Change, read_current

YEARLY_PREFIX = "incoming/"
EXPORT_PREFIX = "exports/"


class MissingColumnError(ValueError):
    """A landed file lacks a required column."""


def files_under(lines: DataFrame, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Lines of the files below ``prefix`` ending in ``suffix``, line ends removed."""
    chosen = lines.where(F.col("source_file").startswith(prefix) & F.col("source_file").endswith(suffix))
    return chosen.withColumn("line", strip_line_end(F.col("line")))


def required_for(source_file: Column) -> Column:
    """The required header names of a file, in checking order."""
    yearly = F.array(*[F.lit(c) for c in BAR_COLUMNS])
    export = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    return F.when(source_file.startswith(YEARLY_PREFIX), yearly).when(
        source_file.startswith(EXPORT_PREFIX), export
    )


def header_checks(lines: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """One row per file: header_columns, extra_columns, missing_column (first absent).

    The required names follow the file's folder (see required_for) unless
    ``required`` is given.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", F.split(strip_line_end(F.col("line")), ",", -1).alias("header")
    )
    if required is None:
        required = required_for(F.col("source_file"))
    else:
        required = F.array(*[F.lit(c) for c in required])
    return headers.select(
        "source_file",
        F.size("header").cast("int").alias("header_columns"),
        F.size(F.filter("header", lambda h: ~F.array_contains(required, h))).cast("int").alias("extra_columns"),
        F.try_element_at(F.filter(required, lambda r: ~F.array_contains(F.col("header"), r)), F.lit(1)).alias(
            "missing_column"
        ),
        "header",
    )


def raise_for_missing(checks: DataFrame) -> None:
    """Stop with an error naming the first missing column of a rejected file."""
    bad = checks.where(F.col("missing_column").isNotNull()).select("source_file", "missing_column").first()
    if bad is not None:
        raise MissingColumnError(f"Column {bad['missing_column']} is missing from {bad['source_file']}")


def plain_fields(line: Column) -> Column:
    """The fields of a line that is split by commas and never quoted."""
    return F.split(line, ",", -1)


def data_fields(lines: DataFrame, headers: DataFrame, split: Callable[[Column], Column] = plain_fields) -> DataFrame:
    """Data lines (line_no > 1) with their split fields and their file's header.

    Adds ``fields_match``: the line has exactly as many fields as the header.
    """
    data = lines.where(F.col("line_no") > 1).withColumn("fields", split(F.col("line")))
    joined = data.join(small_side(headers.select("source_file", "header")), on="source_file")
    return joined.withColumn("fields_match", F.size("fields") == F.size("header"))


def field(name: str) -> Column:
    """The text of the named field, null when the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def bar_values(rows: DataFrame, keep: Sequence[str] = (), symbol_field: str = "stock_symbol") -> DataFrame:
    """Typed bar values parsed from the named text fields, after the ``keep`` columns.

    Both steps stand below inline: filters are not pushed below it, so each line
    is parsed once, and the code generated for a step stays small enough for
    the JVM to compile.
    """
    kept = [*keep, "source_file", F.col("line_no").cast("int").alias("line_no")]
    names = ["date", *NUMERIC_COLUMNS, symbol_field]
    texts = rows.select(F.inline(F.array(F.struct(*kept, *[field(c).alias(c) for c in names]))))
    values = F.struct(
        *keep,
        "source_file",
        "line_no",
        parse_date(F.col("date")).alias("date"),
        *[parse_number(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        parse_volume(F.col("volume")).alias("volume"),
        symbol_field,
    )
    return texts.select(F.inline(F.array(values)))


def clean_yearly_files(
    lines: DataFrame,
    per_symbol: bool = True,
    prefix: str = YEARLY_PREFIX,
    partitions: int | None = None,
    split: Callable[[Column], Column] = plain_fields,
    checks: DataFrame | None = None,
) -> DataFrame:
    """Validate, parse and clean the landed yearly files.

    Files missing a required column are left out whole (see header_checks).
    Lines with no date or an empty symbol are dropped; then each null number
    takes the last non-null value of its column from an earlier kept line of
    the same file and symbol (``per_symbol``) or of the same file.  ``split``
    cuts a line into its fields; ``checks`` are the files' header checks where
    the caller has them.
    """
    yearly = files_under(lines, prefix)
    if checks is None:
        checks = header_checks(yearly, BAR_COLUMNS)
    rows = data_fields(yearly, checks.where(F.col("missing_column").isNull()), split).where("fields_match")
    bars = bar_values(rows).where(
        F.col("date").isNotNull() & F.col("stock_symbol").isNotNull() & (F.col("stock_symbol") != "")
    )
    segment = ["source_file", "stock_symbol"] if per_symbol else ["source_file"]
    filled = fill_forward(numbered_rows(bars, segment, "line_no", partitions), NUMERIC_COLUMNS).rows()
    return filled.select(
        "source_file",
        "line_no",
        "date",
        *[F.col(f"{c}_filled").alias(c) for c in NUMERIC_COLUMNS],
        "stock_symbol",
    )


def write_cleaned_files(change: Change, cleaned: DataFrame, checks: DataFrame) -> None:
    """Write each cleaned file as headed CSV, sorted by symbol, date and line.

    An earlier version of a file is replaced, also by nothing when it has no
    clean row any more.  ``checks`` are the batch's header checks; rejected
    files go to the table rejected_files with their first missing column.
    """
    order = ["source_file", "stock_symbol", "date", "line_no"]
    rows = cleaned.repartitionByRange(*order).sortWithinPartitions(*order).select("source_file", *BAR_COLUMNS)
    change.replace("cleaned_files", rows, by="source_file", parts=checks, as_csv=True)
    rejected = checks.where(F.col("missing_column").isNotNull()).select("source_file", "missing_column")
    change.replace("rejected_files", rejected, by="source_file", parts=checks)


def read_cleaned_files(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned files' rows in force, with each row's number in its file, from 1."""
    schema = T.StructType([*[BARS[c] for c in BAR_COLUMNS], T.StructField("source_file", T.StringType())])
    rows = read_current(spark, folder, "cleaned_files", schema, by="source_file", as_csv=True)
    in_order = sort_rows(rows.withColumn("_one", F.lit(1).cast("long")), ["source_file"], ["_path", "_block", "_read"])
    return running_sum(in_order, "_one", "row_no").rows().select("source_file", "row_no", *BAR_COLUMNS)


def parse_exports(lines: DataFrame) -> DataFrame:
    """Bulk-export lines parsed by header name; a column a file lacks is null.

    Adds ``fields_match`` and ``complete`` (every value present; infinities count).
    """
    exports = files_under(lines, EXPORT_PREFIX)
    headers = header_checks(exports)
    rows = data_fields(exports, headers)
    parsed = bar_values(rows, ["line_id", "fields_match"], "file_name")
    complete = F.lit(True)
    for c in ["date"] + NUMERIC_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    complete = complete & F.col("file_name").isNotNull() & (F.col("file_name") != "")
    return parsed.withColumn("complete", F.col("fields_match") & complete)


def file_offsets(lines: DataFrame) -> DataFrame:
    """(source_file, file_offset): the sum of the largest line numbers of the
    files before it in name order.

    ``file_offset + line_no`` then orders lines by (source_file, line_no) and
    is unique, and it grows only by the lines a batch holds.  One row per
    file; the running sum runs over that small table only.
    """
    from pyspark.sql import Window

    files = lines.groupBy("source_file").agg(F.max("line_no").cast("long").alias("_last_line"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("source_file", F.coalesce(F.sum("_last_line").over(before), F.lit(0)).alias("file_offset"))


def line_order(file_offset: Column, line_no: Column) -> Column:
    """A BIGINT ordering lines by (source_file, line_no) given the file's offset."""
    return file_offset.cast("long") + line_no.cast("long")


def dated_line_order(date: Column, line_no: Column) -> Column:
    return packed_order(date, line_no)


def null_counts(lines: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Per bar column: empty fields before parsing and nulls after it.

    Over the data lines of yearly files that pass the header check and have
    as many fields as their header.
    """
    yearly = files_under(lines, YEARLY_PREFIX)
    checks = header_checks(yearly).where(F.col("missing_column").isNull())
    rows = data_fields(yearly, checks).where("fields_match")
    parsed_as = {
        "date": parse_date(field("date")),
        "volume": parse_volume(field("volume")),
        "stock_symbol": F.when(field("stock_symbol") != "", field("stock_symbol")),
        **{c: parse_number(field(c)) for c in PRICE_COLUMNS},
    }
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(field(c) == "").alias(f"{c}__before"),
            F.count_if(parsed_as[c].isNull()).alias(f"{c}__after"),
        ]
    totals = rows.agg(*aggs)
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__before").cast("bigint").alias("nulls_before"),
                        F.col(f"{c}__after").cast("bigint").alias("nulls_after"),
                    )
                    for c in columns
                ]
            )
        )
    )
