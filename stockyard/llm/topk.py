"""Exact top-k inner products by aggregating sorted lists without random access.

Every block of vectors keeps one list for each dimension, sorted by value.  A
query reads its lists from the helpful end (large values for a positive
weight, small ones for a negative), in slices of equal depth.  What has been
read gives each vector a lower and an upper bound of its score; a vector whose
upper bound falls below the k-th best lower bound is out.  Reading stops when
few vectors are left, and their scores are then completed.  Slices of all lists
and all queries of a block are read at once, as matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.session import read_table

#: Vectors and queries of a block.
BLOCK = 4096
QUERIES = 1024
#: Depths of the lists, as shares of their length, at which bounds are compared.
DEPTHS = (0.35, 0.7)


def _bounds(values: np.ndarray, ranks: np.ndarray, lists: np.ndarray, queries: np.ndarray, depth: int):
    """Lower and upper bounds of all scores after the first `depth` entries of each list."""
    rows = len(values)
    high, low = np.maximum(queries, 0), np.minimum(queries, 0)
    from_top, from_bottom = ranks >= rows - depth, ranks < depth
    top, bottom, most, least = lists[rows - depth], lists[depth - 1], lists[-1], lists[0]
    # An entry that a list has not reached yet lies between the last value read and the list's far end.
    upper = high @ np.where(from_top, values, top).T + low @ np.where(from_bottom, values, bottom).T
    lower = high @ np.where(from_top, values, least).T + low @ np.where(from_bottom, values, most).T
    return lower, upper


def best_of_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Each query's k best vectors of a block (query, vector, score), ties to smaller ids."""
    order = np.argsort(values, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(len(values))[:, None], axis=0)
    lists = np.take_along_axis(values, order, axis=0)
    alive = ids[None, :] != query_ids[:, None]
    for share in DEPTHS:
        depth = max(1, int(len(values) * share))
        if len(values) <= 4 * k:
            break
        lower, upper = _bounds(values, ranks, lists, queries, depth)
        lower[~alive] = -np.inf
        alive &= upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        if alive.mean() < 0.02:
            break
    out = []
    for at in range(len(queries)):
        left = np.flatnonzero(alive[at])
        scores = values[left] @ queries[at]
        best = np.lexsort((ids[left], -scores))[:k]
        out.append((np.full(len(best), query_ids[at]), ids[left[best]], scores[best].astype(np.int64)))
    return [np.concatenate(c) for c in zip(*out)]


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """One row for each block: arrays of ids and of their vectors."""
    numbered = vectors.crossJoin(vectors.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / size)).alias("_n")))
    return numbered.groupBy(F.pmod(F.xxhash64("vec_id"), F.col("_n")).alias("_b"), F.size("x").alias("_length")).agg(
        F.collect_list(F.struct("vec_id", "x")).alias(name)
    )


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors (vec_id, x: array of whole numbers) of highest inner product with each query.

    Returns query_id, rank (from 1), vec_id and score.  A query's own id is
    no candidate.  Vectors of a query's length only are compared with it.
    """

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for c in ("candidates", "queries"):
                    entries = batch.column(c)[row].values
                    x = entries.field("x")
                    sides += [entries.field("vec_id").to_numpy(), np.asarray(x.flatten(), np.float64).reshape(len(x), -1)]
                if sides[1].shape[1] != sides[3].shape[1]:
                    continue
                if sides[1].shape[1] * np.abs(sides[1]).max() * np.abs(sides[3]).max() < 1 << 24:
                    sides[1], sides[3] = sides[1].astype(np.float32), sides[3].astype(np.float32)  # still exact
                found = best_of_block(*sides, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    pairs = _blocks(vectors, BLOCK, "candidates").crossJoin(_blocks(queries, QUERIES, "queries"))
    found = pairs.select("candidates", "queries").repartition(F.xxhash64("candidates", "queries")).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the components times 256 rounded down; empty vectors and those with null or non-finite components are left out."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where((F.size("embedding") > 0) & F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda v: F.floor(256 * v.cast("double")).cast("int")).alias("x")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector of the folder's embeddings table."""
    vectors = scaled(read_table(spark, data_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
