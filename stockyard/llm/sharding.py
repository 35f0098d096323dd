"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Documents alike in all chosen columns lie close together on the curve, so a
shard spans a narrow range of every column.  A reader that filters by any of
them can skip most shards, or most row groups of a shard, by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockyard.llm.storage import stored
from stockyard.session import read_table

#: Bits of each column on the curve: values are put in 2 ** BITS ranges of about equal numbers of rows.
BITS = 6
SHARDS = 16
METADATA = ("lang", "source", "n_chars")


def hilbert_index(places: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """The curve's index of grid cells, given one array of coordinates (0 to 2 ** bits - 1) for each dimension.

    Cells that follow each other on the curve differ by one in one coordinate.
    """
    x = [np.array(p, np.int64) for p in places]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            if axis is not x[0]:
                axis ^= swap
    for lower, upper in zip(x, x[1:]):
        upper ^= lower
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ turned) >> bit) & 1
    return index


def _as_numbers(docs: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a double in the same order; text by the six bytes after the beginning that all values share."""
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, StringType)]
    ends = docs.agg(*[f(F.col(c)).alias(f"{i}{k}") for i, c in enumerate(texts) for k, f in enumerate((F.min, F.max))]).first() if texts else ()
    shared = {}
    for i, c in enumerate(texts):
        low, high = ((ends[2 * i + k] or "").encode() for k in (0, 1))
        shared[c] = next((at for at, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    numbers = []
    for c in columns:
        if c in shared:
            six = F.substring(F.encode(F.col(c), "UTF-8"), shared[c] + 1, 6)
            numbers.append(F.conv(F.rpad(F.hex(six), 12, "0"), 16, 10).cast("double"))
        else:
            numbers.append(F.col(c).cast("double"))
    return numbers


def curve_index(docs: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """A column expression: the place of each row on the curve.  Nulls count as the lowest values."""
    numbers = _as_numbers(docs, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(n, shares, 10_000).alias(str(i)) for i, n in enumerate(numbers)]).first()

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(np.array(c or [], float), v.fillna(-np.inf), side="right") for c, v in zip(cuts, values)]
        return pd.Series(hilbert_index(cells, bits))

    return place(*numbers)


def shard_documents(docs: DataFrame, columns: Sequence[str] = METADATA, shards: int = SHARDS, ties: str = "doc_id") -> DataFrame:
    """All rows and columns of `docs` with their shard (from 0) and slot, the place in the shard (from 0).

    Shards are runs of the curve's order whose row counts differ by one at
    most; rows at the same place of the curve follow by `ties`.  With fewer rows than
    shards some shards stay empty.  Columns named shard or slot are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    keyed = docs.select(F.struct(*kept).alias("row"), curve_index(docs, columns).alias("curve"), F.col(ties).alias("tie"))
    in_order = keyed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie")
    fixed = stored(in_order.withColumn("at", F.monotonically_increasing_id()), "curve-order")
    # `at` holds the partition above 33 bits and the row's number in it below.
    part = F.shiftright("at", 33)
    counts = fixed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    numbered = fixed.withColumn("part", part).join(F.broadcast(offsets), "part")
    position = F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.select("row", "total", position.alias("position")).withColumn("shard", F.expr(f"position * {shards} div total"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder of Parquet files for each shard, rows in the curve's order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the folder, with the size and CRC-32 of its text; row counts are even."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"))
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
