"""A text-quality classifier: a factorisation machine over hashed words and structure statistics.

Every pair of features interacts through low-rank factors.  The sum over all
pairs takes linear time: half of (sum of v x)^2 - sum of (v x)^2 for each factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.samples import held_out, labelled_sample
from stockyard.llm.words import Words, split_words, text_slices, word_hashes
from stockyard.session import read_table

BUCKETS = 1 << 13
FACTORS = 6
#: Score from which a document passes.
PASSES = 0.3

_STATISTICS = 11


def _word_statistics(vocabulary: list[str]) -> np.ndarray:
    """For each word: length and shares of letters, capitals, digits and symbols, and its kind of ending."""
    out = np.empty((len(vocabulary), 7), np.float32)
    for at, word in enumerate(vocabulary):
        length = len(word)
        if word.isalpha():
            letters, digits = length, 0
        else:
            letters, digits = sum(map(str.isalpha, word)), sum(map(str.isdigit, word))
        out[at] = (
            min(length, 30) / 10,
            letters / length,
            length > 1 and word.isupper(),
            digits / length,
            (length - letters - digits) / length,
            letters == 0,
            word[-1] in ".?,;:",
        )
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of texts: (row, bucket, value) of hashed words, and dense statistics by row.

    Texts without words have no word features and statistics of zero.
    """
    words: Words = split_words(texts)
    rows = len(words.offsets) - 1
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(rows), counts)
    hashes = word_hashes(words.vocabulary)
    slots, times = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)[words.index], return_counts=True)
    row, bucket = slots // BUCKETS, slots % BUCKETS
    value = (times / np.maximum(counts, 1)[row]).astype(np.float32) ** 0.5
    dense = np.zeros((rows, _STATISTICS), np.float32)
    if len(words.index):
        by_word = _word_statistics(words.vocabulary)
        full = counts > 0
        starts = words.offsets[:-1][full]
        for column in range(by_word.shape[1]):
            dense[full, column] = np.add.reduceat(by_word[words.index, column], starts) / counts[full]
        distinct = np.unique(owner * len(hashes) + words.index) // len(hashes)
        dense[:, 7] = np.bincount(distinct, minlength=rows) / np.maximum(counts, 1)
        dense[:, 8] = np.log1p(counts) / 10
        dense[:, 9] = np.bincount(row, minlength=rows) / np.maximum(counts, 1) ** 0.75
        dense[:, 10] = 1
    return row, bucket, value, dense


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + w x + interactions); hashed words first, then statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, data) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, bucket, value, dense = data
        rows = len(dense)
        linear = np.bincount(row, self.weights[bucket] * value, rows) + dense @ self.weights[BUCKETS:]
        scaled = self.factors[:, bucket] * value
        once = np.stack([np.bincount(row, s, rows) for s in scaled], 1) + dense @ self.factors[:, BUCKETS:].T
        squares = np.bincount(row, (scaled**2).sum(axis=0), rows) + dense**2 @ (self.factors[:, BUCKETS:] ** 2).sum(axis=0)
        return self.bias + linear, once, squares

    def score(self, data) -> np.ndarray:
        linear, once, squares = self.sums(data)
        return 1 / (1 + np.exp(-np.clip(linear + 0.5 * ((once**2).sum(axis=1) - squares), -30, 30)))


def fit(texts: list[str], labels: list[int], rounds: int = 60, batch: int = 256, rate: float = 0.02, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; without labels of both kinds every score is their mean (1 without any)."""
    share = float(np.mean(labels)) if labels else 1.0
    random = np.random.default_rng(seed)
    size = BUCKETS + _STATISTICS
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.02, (FACTORS, size)))
    if share in (0.0, 1.0):
        model.bias, model.factors = 30.0 * (2 * share - 1), np.zeros((FACTORS, size))
        return model
    parts = []
    for at in range(0, len(texts), 500):  # bounds the memory for splitting words
        row, *rest = features(pa.array(texts[at : at + 500], pa.large_string()))
        parts.append((row + at, *rest))
    row, bucket, value, dense = map(np.concatenate, zip(*parts))
    starts = np.searchsorted(row, np.arange(len(texts) + 1))
    target = np.array(labels, float)
    state = [np.zeros_like(x) for x in (model.weights, model.weights, model.factors, model.factors)]
    steps = 0
    for _ in range(max(4, min(rounds, rounds * 1500 // len(texts)))):
        shuffled = random.permutation(len(texts))
        for at in range(0, len(texts), batch):
            part = shuffled[at : at + batch]
            lengths = starts[part + 1] - starts[part]
            own = np.repeat(np.arange(len(part)), lengths)
            index = np.repeat(starts[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            b, v, d = bucket[index], value[index], dense[part]
            _, once, _ = model.sums((own, b, v, d))
            error = (model.score((own, b, v, d)) - target[part]) / len(part)
            by_word = error[own] * v
            for_weights = np.concatenate([np.bincount(b, by_word, BUCKETS), error @ d])
            for_factors = np.empty_like(model.factors)
            for f in range(FACTORS):
                for_factors[f, :BUCKETS] = np.bincount(b, by_word * (once[own, f] - model.factors[f, b] * v), BUCKETS)
                for_factors[f, BUCKETS:] = (error * once[:, f]) @ d - (error @ d**2) * model.factors[f, BUCKETS:]
            steps += 1
            for k, (held, slope) in enumerate(((model.weights, for_weights), (model.factors, for_factors))):
                slope = slope + 1e-5 * held
                mean, spread = state[2 * k], state[2 * k + 1]
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope**2 - spread)
                held -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(spread / (1 - 0.999**steps)) + 1e-8)
            model.bias -= rate * error.sum()
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted of each row of docs (doc_id, text).

    Only the text is used.  Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_slices(batches):
            scores = shared.value.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= PASSES).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the folder's quality labels and score all its documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit(*labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality")))


def passing_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The rows of `docs` whose text the model passes, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def keep(batches):
        for batch in text_slices(batches):
            yield batch.filter(pa.array(shared.value.score(features(batch.column(text))) >= PASSES))

    return docs.mapInArrow(keep, docs.schema)
