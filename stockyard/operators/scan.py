"""Ordered scans (forward fill, previous row, running sum, moving frames) that
stay distributed when one segment is very large.

A window partitioned by symbol sends a whole symbol to one task, and a window
with no partition sends the whole table to one task.  Here the rows are
sorted once by (segment, order) into range partitions of about equal size, so
a large segment covers several partitions:

1. the window runs inside each partition;
2. a segment that goes on from one partition to the next hands over one carry
   row (its last values, or its sum), so there are fewer carry rows than
   partitions;
3. the carry is broadcast back to the rows of the later partition.

Rows that already carry their place, such as the lines of a file, are cut
into stretches by it instead of being sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_PART = "_part"
#: Rows of a segment that one window task of a moving frame holds.
FRAME_ROWS = 1_000_000


@dataclass(frozen=True)
class SortedRows:
    """Rows in range partitions or stretches: ``frame`` carries their number in ``_part``."""

    frame: DataFrame
    segment: tuple[str, ...]
    order: tuple[str, ...]
    #: Whether a partition has one carry row at most, so that all of them can be broadcast.
    few_carries: bool = True

    def with_frame(self, frame: DataFrame) -> SortedRows:
        """The same partitions with other columns."""
        return replace(self, frame=frame)

    def rows(self) -> DataFrame:
        return self.frame.drop(_PART)


def sort_rows(df: DataFrame, segment: Sequence[str], order: Sequence[str], partitions: int | None = None) -> SortedRows:
    """Range-partition ``df`` by its segment and order columns.

    The session's shuffle partitions apply unless ``partitions`` is given.
    The checkpoint fixes which rows share a partition, because range bounds
    are sampled anew whenever a plan runs again.
    """
    keys = [*segment, *order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    fixed = ranged.withColumn(_PART, F.spark_partition_id()).checkpoint()
    return SortedRows(fixed, tuple(segment), tuple(order))


def numbered_rows(df: DataFrame, segment: Sequence[str], number: str, partitions: int | None = None) -> SortedRows:
    """Cut ``df`` into stretches of ``FRAME_ROWS`` by ``number``, which orders the rows of a segment.

    The rows stay where they are: nothing is sampled or sorted.  ``partitions``
    cuts the range of numbers into about that many stretches instead.
    """
    fixed = df.checkpoint()
    length = FRAME_ROWS
    if partitions:
        length = max((fixed.agg(F.max(number)).first()[0] or 0) // partitions, 1)
    return SortedRows(fixed.withColumn(_PART, F.floor(F.col(number) / length)), tuple(segment), (number,), few_carries=False)


def _window(s: SortedRows) -> WindowSpec:
    return Window.partitionBy(_PART, *s.segment).orderBy(*s.order)


def _with_carry(s: SortedRows, rows: DataFrame, summary: DataFrame, carried: dict[str, Column]) -> DataFrame:
    """Join each partition's carry to its rows; ``summary`` has one row per partition and segment.

    Only a range partition's first segment can have begun earlier, so at most
    one row per partition is left to broadcast.  In a stretch every segment can.
    """
    keys = [_PART, *s.segment]
    earlier = Window.partitionBy(*s.segment).orderBy(_PART)
    handed = summary.select(
        *keys,
        F.row_number().over(earlier).alias("_nth"),
        *[c.over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(name) for name, c in carried.items()],
    )
    carries = handed.where("_nth > 1").drop("_nth")
    return rows.join(F.broadcast(carries) if s.few_carries else carries, on=keys, how="left")


def fill_forward(s: SortedRows, columns: Sequence[str]) -> SortedRows:
    """Add ``<c>_filled`` (last non-null value up to this row) and ``<c>_prev``
    (the previous row's filled value) per segment."""
    upto = _window(s).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _window(s).rowsBetween(Window.unboundedPreceding, -1)
    local = s.frame.withColumns(
        {
            **{f"{c}_filled": F.last(c, ignorenulls=True).over(upto) for c in columns},
            **{f"{c}_prev": F.last(c, ignorenulls=True).over(before) for c in columns},
        }
    )
    place = F.struct(*s.order)
    summary = s.frame.groupBy(_PART, *s.segment).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{c}_last") for c in columns]
    )
    carried = {f"_{c}_carry": F.last(f"_{c}_last", ignorenulls=True) for c in columns}
    joined = _with_carry(s, local, summary, carried)
    filled = {f"{c}_{kind}": F.coalesce(f"{c}_{kind}", f"_{c}_carry") for c in columns for kind in ("filled", "prev")}
    return s.with_frame(joined.withColumns(filled).drop(*carried))


def running_sum(s: SortedRows, value: str, name: str) -> SortedRows:
    """Add ``name``: the sum of ``value`` over the segment up to this row."""
    local = s.frame.withColumn(name, F.sum(value).over(_window(s).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = s.frame.groupBy(_PART, *s.segment).agg(F.sum(value).alias("_total"))
    joined = _with_carry(s, local, summary, {"_carry": F.sum("_total")})
    total = F.when(F.col("_carry").isNull(), F.col(name)).otherwise(F.coalesce(name, F.lit(0)) + F.col("_carry"))
    return s.with_frame(joined.withColumn(name, total).drop("_carry"))


def running_max(s: SortedRows, value: str, name: str) -> SortedRows:
    """Add ``name``: the greatest ``value`` of the segment up to this row."""
    local = s.frame.withColumn(name, F.max(value).over(_window(s).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = s.frame.groupBy(_PART, *s.segment).agg(F.max(value).alias("_greatest"))
    joined = _with_carry(s, local, summary, {"_carry": F.max("_greatest")})
    return s.with_frame(joined.withColumn(name, F.greatest(name, "_carry")).drop("_carry"))


def moving_frames(s: SortedRows, rows_before: int, frame_rows: int = FRAME_ROWS) -> tuple[DataFrame, WindowSpec, Column]:
    """Cut long segments so that a frame of ``rows_before`` earlier rows fits in one task.

    Rows are numbered within their segment and cut into stretches of
    ``frame_rows``; each stretch borrows the last ``rows_before`` rows of the
    one before it.  Returns the rows with the borrowed ones, the window to
    aggregate over, and the condition that drops the borrowed rows afterwards.
    ``_place`` numbers a segment's rows from 1.
    """
    if frame_rows < rows_before:
        raise ValueError("a stretch must hold the rows that the next one borrows")
    numbered = running_sum(s.with_frame(s.frame.withColumn("_one", F.lit(1).cast("long"))), "_one", "_place").rows()
    own = F.floor((F.col("_place") - 1) / frame_rows)
    lent = (F.col("_place") - 1) % frame_rows >= frame_rows - rows_before
    spread = numbered.drop("_one").withColumn("_own", own).withColumn(
        "_stretch", F.explode(F.when(lent, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own")))
    )
    window = Window.partitionBy(*s.segment, "_stretch").orderBy("_place")
    return spread, window, F.col("_own") == F.col("_stretch")


def global_positions(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number rows from 1 in ``order`` without a single-task window.

    The frame is range-sorted once and checkpointed so that its partitions are
    fixed; each partition is counted, the counts are prefix-summed (one row
    per partition) and added to the row's index within its partition.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), on="_part")
    return (
        numbered.withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
        .orderBy(name)
    )
