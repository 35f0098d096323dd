"""Column expressions shared by the batch and streaming jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_double() -> Column:
    return F.lit(None).cast("double")


# Ordering keys pack a date and a BIGINT tie-break into one decimal so that
# first/last lookups stay inside hash aggregation (a struct key forces a
# sort-based aggregate).
_TIEBREAKS = Decimal(1 << 64)
_EPOCH = "1900-01-01"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; null is the only missing value downstream."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, null_double())


def year_of(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c).cast("int")


def packed_order(date: Column | str, tiebreak: Column | str) -> Column:
    """One number that orders rows by (date, tiebreak); rows without a date are ordered by tiebreak alone."""
    date = F.col(date) if isinstance(date, str) else date
    tiebreak = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    days = F.coalesce(F.datediff(date, F.lit(_EPOCH)), F.lit(0)).cast("decimal(10,0)")
    return days * F.lit(_TIEBREAKS) + tiebreak.cast("decimal(19,0)")


def as_written(c: Column | str) -> Column:
    """A price as the decimal number it is written as; null beyond 8 decimals or 10 digits before them."""
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast("decimal(18,8)")
    return F.when(exact.cast("double") == c, exact)


def is_infinite(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.abs(c) == F.lit(float("inf"))


def is_missing(c: Column | str) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)
