"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of whole numbers.  Several candidates share
one multiplication: their components, shifted to be positive, are placed in
separate bit fields of one wide number.  One product for each component of
the anchor then adds up all their scores side by side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and anchors of a block.
CANDIDATES = 4096
ANCHORS = 2048
#: Bits of a whole number that a double holds exactly.
WIDTH = 53
#: Candidates in one number of any size, where components are too large for doubles.
WIDE_FIELDS = 64
_LONG = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of 64-bit whole numbers, exact; beyond 64 bits the nearest one that fits."""
    size = anchors.shape[1]
    low_a, low_c = int(anchors.min()), int(candidates.min())
    most = size * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)
    field = max(1, most.bit_length())
    fields = WIDTH // field
    if not fields or max(map(abs, (low_a, low_c, int(anchors.max()), int(candidates.max())))) >= 1 << 26:
        return _wide_products(anchors, candidates, low_a, low_c, field)
    shifted = (candidates - low_c).astype(np.float64)
    each = -(-len(candidates) // fields)  # field f holds the candidates from f * each on
    packed = np.zeros((each, size))
    for f in range(fields):
        part = shifted[f * each : (f + 1) * each]
        packed[: len(part)] += part * float(1 << f * field)
    sums = ((anchors - low_a).astype(np.float64) @ packed.T).astype(np.int64)
    mask = (1 << field) - 1
    found = np.concatenate([(sums >> f * field) & mask for f in range(fields)], axis=1)[:, : len(candidates)]
    return found + low_c * anchors.sum(axis=1)[:, None] + low_a * candidates.sum(axis=1) - size * low_a * low_c


def _wide_products(anchors: np.ndarray, candidates: np.ndarray, low_a: int, low_c: int, field: int) -> np.ndarray:
    """The same with Python's whole numbers, which have no largest one."""
    found = np.zeros((len(anchors), len(candidates)), np.int64)
    plain, mask = [[int(v) for v in row] for row in anchors], (1 << field) - 1
    for at in range(0, len(candidates), WIDE_FIELDS):
        part = [[int(v) for v in row] for row in candidates[at : at + WIDE_FIELDS]]
        packed = [sum(v - low_c << f * field for f, v in enumerate(column)) for column in zip(*part)]
        for row, anchor in enumerate(plain):
            total = sum((v - low_a) * p for v, p in zip(anchor, packed))
            for f, candidate in enumerate(part):
                score = (total >> f * field & mask) + low_c * sum(anchor) + low_a * sum(candidate) - len(anchor) * low_a * low_c
                found[row, at + f] = min(max(score, _LONG.min), _LONG.max)
    return found


def _best(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Of the given places those with the k highest scores, ties to smaller ids."""
    if len(places) > k:
        values = scores[places]
        places = places[values >= np.partition(values, -k)[-k]]
    return places[np.lexsort((ids[places], ~scores[places]))[:k]]


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows as arrays of structs, about `size` in each, vectors of equal length together."""
    numbered = rows.crossJoin(F.broadcast(rows.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / size)).alias("_n"))))
    block = F.pmod(F.xxhash64("vec_id"), F.col("_n"))
    return numbered.groupBy(F.size("x").alias("length"), block.alias(f"{name}_block")).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def _search(anchors: DataFrame, rows: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Run `choose` on the scores of every block of anchors with every block of candidates."""

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                sides = []
                for name in ("anchors", "candidates"):
                    entries = batch.column(name)[at].values
                    x = entries.field("x")
                    sides.append((entries, x.flatten().to_numpy().reshape(len(x), -1)))
                found = choose(sides[0][0], sides[1][0], packed_products(sides[0][1], sides[1][1]))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    names = [part.split()[0] for part in schema.split(", ")]
    pairs = _blocks(anchors, ANCHORS, "anchors").join(_blocks(rows, CANDIDATES, "candidates"), "length")
    spread = pairs.repartition("length", "anchors_block", "candidates_block")
    return spread.select("anchors", "candidates").mapInArrow(search, schema)


def _long(entries, name: str) -> np.ndarray:
    return entries.field(name).to_numpy(zero_copy_only=False).astype(np.int64)


def _top(rows: DataFrame, group: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor's best `positives` rows of its label, the best `negatives` rows of other labels.

    Both tables have vec_id, label and x, an array of whole numbers; a row whose id is the anchor's is never
    a partner, and vectors of different lengths are not compared.  A negative's score lies
    between `least` and `most` percent of the positive's.  Higher scores come first, ties by smaller vec_id.
    Rows that repeat an id count one by one; a repeated anchor id is answered once.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    anchors = anchors.select("vec_id", "label", "x").dropDuplicates(["vec_id"])
    vectors = vectors.select("vec_id", "label", "x")

    def best_positives(own, others, scores):
        ids, labels, known, known_labels = _long(others, "vec_id"), _long(others, "label"), _long(own, "vec_id"), _long(own, "label")
        found = []
        for row, (anchor, label) in enumerate(zip(known, known_labels)):
            best = _best(np.flatnonzero((labels == label) & (ids != anchor)), scores[row], ids, positives)
            found.append((np.full(len(best), anchor), ids[best], scores[row, best]))
        return [np.concatenate(c) for c in zip(*found)]

    near = _search(anchors, vectors, best_positives, "anchor_id long, positive_id long, positive_score long")
    near = _top(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct("rank", "positive_id", "positive_score")).alias("positives"))

    def best_negatives(own, others, scores):
        ids, labels, known, known_labels = _long(others, "vec_id"), _long(others, "label"), _long(own, "vec_id"), _long(own, "label")
        lists, found = own.field("positives"), [[np.zeros(0, np.int64)] * 6]
        for row, (anchor, label) in enumerate(zip(known, known_labels)):
            other = np.flatnonzero((labels != label) & (ids != anchor))
            values = scores[row, other]
            for place, positive, score in zip(*(_long(lists[row].values, c) for c in ("rank", "positive_id", "positive_score"))):
                score = int(score)
                low, high = -(-least * score // 100), most * score // 100
                if low > high:  # nothing lies below a negative score and above half of it
                    continue
                best = _best(other[(values >= low) & (values <= high)], scores[row], ids, negatives)
                same = [np.full(len(best), v) for v in (anchor, place, positive, score)]
                found.append([*same, ids[best], scores[row, best]])
        return [np.concatenate(c) for c in zip(*found)]

    schema = "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    known = anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id")
    hard = _top(_search(known, vectors, best_negatives, schema), ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_components(vector: Column | str, scale: int = 256) -> Column:
    """The components times `scale`, rounded down; null if the vector is null or empty or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda v: F.floor(scale * v.cast("double"))))


def embedding_negatives(embeddings: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives among labelled embeddings (vec_id, embedding, label), for the rows that `anchor` holds for."""
    rows = embeddings.select("vec_id", "label", whole_components("embedding").alias("x"), anchor.alias("anchor"))
    sound = rows.where(F.col("label").isNotNull() & F.col("x").isNotNull() & F.col("vec_id").isNotNull())
    return hard_negatives(sound, sound.where("anchor"))
