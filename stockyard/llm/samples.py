"""Labelled rows for fitting the text models: a bounded sample, never the held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.
FITTED_DOCUMENTS = 6000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FITTED_DOCUMENTS) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of up to `rows` labelled documents outside the held-out fifth.

    The smallest hashes of doc_id are taken, half of them of the rarer label if it has so many.
    Texts longer than 20,000 characters are left to the others.
    """
    known = labels.select("doc_id", F.col(label).alias("_label")).where(F.col("_label").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = known.dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    counts = {r[0]: r[1] for r in chosen.groupBy("_label").count().collect()}
    rare = min((0, 1), key=lambda v: counts.get(v, 0))
    few = min(counts.get(rare, 0), rows // 2)
    parts = [chosen.where(F.col("_label") == v).orderBy(order).limit(n) for v, n in ((rare, few), (1 - rare, rows - few))]
    picked = parts[0].unionByName(parts[1])
    found = docs.select("doc_id", "text").where(F.length("text") <= 20_000).join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text")
    taken = found.select("text", "_label").collect()
    return [r[0] for r in taken], [r[1] for r in taken]
