"""Join helpers: broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if it is small enough.

    The checkpoint fixes its content, so the count and the join see the same
    rows; larger sides are joined by shuffle (with adaptive skew handling).
    """
    fixed = df.checkpoint()
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def one_row(df: DataFrame) -> DataFrame:
    """A one-row aggregate, broadcast: its size is known in advance."""
    return F.broadcast(df)
