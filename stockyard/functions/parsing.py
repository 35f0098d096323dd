"""Lenient parsing of CSV text fields into typed bar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order.  The first two are the ISO date
# with and without a time of day (the time is dropped).
DATE_FORMATS = ["yyyy-M-d", "yyyy/M/d", "M/d/yyyy"]
DATETIME_FORMATS = ["yyyy-M-d HH:mm:ss"]

# Plain decimal text, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_date(text: Column) -> Column:
    """A real calendar date in one of the accepted layouts, else null."""
    candidates = [F.try_to_date(text, f) for f in DATE_FORMATS]
    candidates += [F.to_date(F.try_to_timestamp(text, F.lit(f))) for f in DATETIME_FORMATS]
    return F.coalesce(*candidates)


def parse_number(text: Column) -> Column:
    """Decimal text as DOUBLE; 'inf' and '-inf' are infinities; else null."""
    return (
        F.when(text.rlike(_DECIMAL), text.try_cast("double"))
        .when(text == F.lit("inf"), F.lit(float("inf")))
        .when(text == F.lit("-inf"), F.lit(float("-inf")))
    )


def parse_volume(text: Column) -> Column:
    """A volume as BIGINT, every digit kept: decimal text such as '1200.0' gives 1200."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("decimal(38,6)").try_cast("bigint"))


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")
