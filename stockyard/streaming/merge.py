"""Keyed merges of micro-batches into year-partitioned parquet tables.

Each micro-batch replaces the rows of the keys it carries.  Only the touched
year partitions are read and rewritten (dynamic partition overwrite), so the
work per batch follows the batch, not the whole table, and replaying a batch
gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitions(spark: SparkSession, path: str, years: Sequence[int], schema: str) -> DataFrame | None:
    """The stored rows of the given years; the literal year list prunes the
    table's year partitions, so other years are not read at all."""
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("year").isin(list(years)))


def merge_by_year(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: str,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Write ``combine(stored rows of the batch's years, batch)`` back over those years.

    ``combine`` must return one row per key with the table's columns; the
    touched years table is bounded by the calendar span of the batch.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    fixed = batch.select(*columns).checkpoint()
    # Distinct years are bounded by the calendar span of the batch.
    years = sorted({r[0] for r in fixed.select("year").distinct().collect() if r[0] is not None})
    stored = read_partitions(spark, path, years, schema)
    merged = combine(None if stored is None else stored.select(*columns), fixed).select(*columns).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def merge_first_by_year(
    spark: SparkSession, batch: DataFrame, path: str, schema: str, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Keep, per key, the row first in ``order`` across the table and the batch.

    Most batches only add keys or bring later copies of stored keys; then the
    batch's new keys are appended and nothing stored is rewritten.  Only a
    batch holding an earlier copy of a stored key rewrites its years (as
    ``merge_by_year`` does).  A replayed batch finds its rows stored and
    appends nothing.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    combine = first_by(keys, order)
    fixed = combine(None, batch.select(*columns)).select(*columns).checkpoint()
    years = sorted({r[0] for r in fixed.select("year").distinct().collect() if r[0] is not None})
    stored = read_partitions(spark, path, years, schema)
    if stored is not None:
        seen = stored.select(*(F.col(k).alias(f"_stored_{k}") for k in keys), F.struct(*order).alias("_stored_order"))
        matched = fixed.join(seen, on=_same_keys(keys), how="left")
        if not matched.where(F.struct(*order) < F.col("_stored_order")).isEmpty():
            merge_by_year(spark, fixed, path, schema, combine)
            return
        fixed = matched.where(F.col("_stored_order").isNull()).select(*columns)
    fixed.write.mode("append").partitionBy("year").parquet(path)


def first_by(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A combine step keeping, per key, the row that is first in ``order``."""

    def combine(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if stored is None else stored.unionByName(batch)
        others = [c for c in rows.columns if c not in keys and c not in order]
        best = rows.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_best"))
        return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + others])

    return combine


def replace_keys(keys: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A combine step where the batch's rows replace stored rows of the same key."""

    def combine(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        if stored is None:
            return batch
        new = batch.select(*(F.col(k).alias(f"_stored_{k}") for k in keys))
        return stored.join(new, on=_same_keys(keys), how="left_anti").unionByName(batch)

    return combine


def _same_keys(keys: Sequence[str]) -> list[Column]:
    """Equality of each key with its ``_stored_`` copy; null keys are equal, so a replay finds them."""
    return [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
