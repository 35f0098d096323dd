"""Bottom-k fingerprints of documents: the k smallest hashes of their word shingles.

Fingerprints of two parts merge into that of the whole.  Two fingerprints
estimate how alike the texts are and how much of one lies in the other; one
estimates the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.storage import stored
from stockyard.llm.words import shingles, split_words, text_slices
from stockyard.session import read_table

#: Hashes kept, and words of a shingle.
KEPT = 64
SHINGLE_WORDS = 5


def sketch(hashes: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The `kept` smallest distinct 32-bit hashes of a set."""
    return np.unique((np.sort(hashes)[: 2 * kept] >> np.uint64(32)).astype(np.uint32))[:kept]


def merged(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.union1d(a, b)[:kept]


def resemblance(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated intersection over union; 1 for two empty sets."""
    union = merged(a, b, kept)
    return float(np.isin(union, np.intersect1d(a, b)).sum() / len(union)) if len(union) else 1.0


def distinct_shingles(a: np.ndarray, kept: int = KEPT) -> float:
    """Estimated size of the set; exact below `kept`."""
    return float(len(a)) if len(a) < kept else (kept - 1) * 2.0**32 / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of a's set that lies in b's; 1 for an empty a."""
    size = distinct_shingles(a, kept)
    shared = resemblance(a, b, kept) * distinct_shingles(merged(a, b, kept), kept)
    return min(1.0, shared / size) if size else 1.0


def as_text(a: np.ndarray) -> str:
    """A sketch as base64 of its big-endian 32-bit hashes."""
    return base64.b64encode(a.astype(">u4").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u4").astype(np.uint32)


def sketches_of(texts: list[str]) -> list[np.ndarray]:
    return [sketch(s) for s in shingles(split_words(pa.array(texts, pa.large_string())), SHINGLE_WORDS)]


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _compare(texts: list[str], following: list[str]) -> list[list]:
    """Result columns, without doc_id, for texts and the text that follows each."""
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
    own, after = sketches_of(texts), sketches_of(edited)
    # Most texts follow the one before, so their sketches are known already.
    next_ones = [*own[1:], sketches_of(following[-1:])[0]] if texts[1:] == following[:-1] else sketches_of(following)
    return [
        [len(t) for t in texts],
        [hashlib.sha256(e.encode()).hexdigest() for e in edited],
        [as_text(s) for s in own],
        [as_text(s) for s in after],
        [resemblance(a, b) for a, b in zip(own, after)],
        [resemblance(a, b) for a, b in zip(own, next_ones)],
    ]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its last quarter replaced by the start of the next document.

    The next document is that of the next doc_id; after the last comes the
    first.  Null texts are empty.  Repeated doc_ids follow each other.
    `near_edited` and `near_next` are estimated likenesses from 0 to 1.
    """
    schema = f"{_RESULT}, shard int, first_text string, last_text string"
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    names = [part.split()[0] for part in schema.split(", ")]

    def rows(columns):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def follow(batches):
        shard, first, held = TaskContext.get().partitionId(), None, None
        for batch in text_slices(batches):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held, ids, texts, following = (ids[-1], texts[-1]), ids[:-1], texts[:-1], texts[1:]
            if ids:
                firsts = [texts[0] if first is None else None, *[None] * (len(ids) - 1)]
                first = texts[0]
                yield rows([ids, *_compare(texts, following), [shard] * len(ids), firsts, [None] * len(ids)])
        if held:
            yield rows([[held[0]], *[[None]] * 6, [shard], [held[1] if first is None else None], [held[1]]])

    def finish(batches):
        for batch in text_slices(batches):
            texts, following = batch.column("text").to_pylist(), batch.column("next_text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([batch.column("doc_id").to_pylist(), *_compare(texts, following)], types)], names[:7]
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = stored(ordered.mapInArrow(follow, schema), "fingerprints")
    # The last text of each shard meets the first one of the next; only their numbers pass through one task.
    shards = compared.where("first_text is not null").select("shard")
    place = F.row_number().over(Window.orderBy("shard"))
    shards = stored(shards.select("shard", place.alias("place"), F.count("*").over(Window.partitionBy()).alias("n")), "shards")
    firsts = compared.where("first_text is not null").join(shards, "shard").select("place", F.col("first_text").alias("next_text"))
    lasts = compared.where("last_text is not null").join(shards, "shard")
    lasts = lasts.select((F.col("place") % F.col("n") + 1).alias("place"), "doc_id", F.col("last_text").alias("text"))
    ends = lasts.join(firsts, "place").select("doc_id", "text", "next_text").mapInArrow(finish, _RESULT)
    return compared.where("last_text is null").select(*names[:7]).unionByName(ends)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the folder's documents, each compared with an edited text and the next document."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
