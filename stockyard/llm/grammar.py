"""Token-id files compressed by a grammar, with random access to each document.

Re-Pair: in every round the most frequent pairs of neighbouring symbols each
become a new symbol (a rule), until no pair is frequent enough.  Documents lie
in ascending order of doc_id over shards and blocks; a block keeps its rules,
the number of ids each rule stands for, and each document's share of its
symbols, so that one document can be decoded without the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.storage import work_folder
from stockyard.llm.tokens import crc32_of, encoder, tokenizer_path
from stockyard.llm.words import text_slices
from stockyard.session import read_table

END_ID = 2
#: Text of a block, which has rules of its own.
BLOCK_BYTES = 12 << 20
#: First symbol that stands for a pair; token ids lie below it.
FIRST_RULE = 50_000
#: Rounds of replacement, and rules added by a round at most.
ROUNDS = 4
RULES_PER_ROUND = 3000
#: A pair must occur so often in a block to get a rule.
LEAST_COUNT = 16

_BLOCKS = (
    "shard int, block int, n_tokens long, doc_ids array<long>, doc_symbols array<int>, doc_tokens array<int>,"
    " rules binary, rule_lengths binary, symbols binary"
)
_COUNTERS = 1 << 20


def _frequent_pairs(symbols: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """The most frequent pairs (left << 16 | right) among positions marked `inner`."""
    pairs = (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:]
    slots = (pairs * np.uint32(2654435761)) >> np.uint32(12)
    counts = np.bincount(slots[inner], minlength=_COUNTERS)
    # Slots hold several pairs at times, so only the fullest slots are counted pair by pair.
    least = max(LEAST_COUNT, int(np.partition(counts, -RULES_PER_ROUND)[-RULES_PER_ROUND]))
    found, times = np.unique(pairs[inner & (counts >= least)[slots]], return_counts=True)
    order = np.argsort(-times, kind="stable")[:RULES_PER_ROUND]
    return found[order[times[order] >= LEAST_COUNT]]


def compress(ids: np.ndarray, doc_tokens: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress ids below FIRST_RULE: (symbols, symbols of each document, rules).

    Rule r is a row (left, right) and has the symbol FIRST_RULE + r.  No rule
    spans two documents.
    """
    symbols = ids.astype(np.uint16)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(doc_tokens) - 1] = True
    rules: list[np.ndarray] = []
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        new = _frequent_pairs(symbols, ~last[:-1])
        known = sum(map(len, rules))
        new = new[: (1 << 16) - FIRST_RULE - known]
        if not len(new):
            break
        pairs = (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:]
        slots = (pairs * np.uint32(2654435761)) >> np.uint32(12)
        owner = np.full(_COUNTERS, -1, np.int32)
        owner[(new * np.uint32(2654435761)) >> np.uint32(12)] = np.arange(len(new))
        kept = np.flatnonzero(owner[(new * np.uint32(2654435761)) >> np.uint32(12)] == np.arange(len(new)))
        rule = owner[slots]
        hits = np.flatnonzero((rule >= 0) & ~last[:-1])
        hits = hits[new[rule[hits]] == pairs[hits]]
        if not len(hits):
            break
        # Matches may overlap; of each run of neighbours every other one is replaced.
        starts = np.concatenate([[True], np.diff(hits) > 1])
        run_start = hits[np.maximum.accumulate(np.where(starts, np.arange(len(hits)), 0))]
        hits = hits[(hits - run_start) % 2 == 0]
        number = np.full(len(new), -1, np.int64)
        number[kept] = np.arange(len(kept))
        symbols[hits] = (FIRST_RULE + known + number[rule[hits]]).astype(np.uint16)
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        last[hits] = last[hits + 1]
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([new[kept] >> np.uint32(16), new[kept] & np.uint32(0xFFFF)], 1).astype(np.uint16))
    ends = np.flatnonzero(last)
    doc_symbols = np.diff(np.concatenate([[-1], ends]))
    return symbols, doc_symbols, np.concatenate(rules) if rules else np.empty((0, 2), np.uint16)


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that `symbols` stand for."""
    expansions: list[np.ndarray] = []
    single = np.arange(FIRST_RULE, dtype=np.uint16)
    for left, right in rules.tolist():
        parts = [single[s : s + 1] if s < FIRST_RULE else expansions[s - FIRST_RULE] for s in (left, right)]
        expansions.append(np.concatenate(parts))
    lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), np.fromiter(map(len, expansions), np.int64, len(expansions))])
    table = np.concatenate([single, *expansions])
    starts = np.cumsum(lengths) - lengths
    long = lengths[symbols]
    before = np.cumsum(long) - long
    return table[np.repeat(starts[symbols] - before, long) + np.arange(int(long.sum()))].astype(np.uint32)


def read_document(block, position: int) -> np.ndarray:
    """Decode one document of a block row, by its position in the block."""
    start = sum(block["doc_symbols"][:position])
    symbols = np.frombuffer(block["symbols"], "<u2")[start : start + block["doc_symbols"][position]]
    return expand(symbols, np.frombuffer(block["rules"], "<u2").reshape(-1, 2))


def write_ids(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every document and write the ids of all, in ascending doc_id order, to `folder`.

    Null texts are empty: their documents hold the end id alone.
    """
    path = path or tokenizer_path()

    def encode(batches):
        shard = TaskContext.get().partitionId()
        for block, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            ids, offsets = encoder(path).encode(batch.column("text"), end_id)
            doc_tokens = np.diff(offsets)
            symbols, doc_symbols, rules = compress(ids, doc_tokens)
            lengths = np.ones(1 << 16, np.uint32)
            for number, (left, right) in enumerate(rules.tolist()):
                lengths[FIRST_RULE + number] = lengths[left] + lengths[right]
            rule_lengths = lengths[FIRST_RULE : FIRST_RULE + len(rules)]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "block": block,
                        "n_tokens": len(ids),
                        "doc_ids": batch.column("doc_id").to_pylist(),
                        "doc_symbols": doc_symbols.tolist(),
                        "doc_tokens": doc_tokens.tolist(),
                        "rules": rules.astype("<u2").tobytes(),
                        "rule_lengths": rule_lengths.astype("<u4").tobytes(),
                        "symbols": symbols.astype("<u2").tobytes(),
                    }
                ],
                schema=pa.schema(
                    [("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
                    + [(c, pa.list_(pa.int32())) for c in ("doc_symbols", "doc_tokens")]
                    + [(c, pa.binary()) for c in ("rules", "rule_lengths", "symbols")]
                ),
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCKS).write.parquet(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: doc_id, start, n_tokens and ids_crc32 of each document.

    `start` counts the ids of all documents before it.
    """

    def decode(batches):
        for batch in batches:
            for block in batch.to_pylist():
                ids = expand(np.frombuffer(block["symbols"], "<u2"), np.frombuffer(block["rules"], "<u2").reshape(-1, 2))
                ends = np.cumsum(block["doc_tokens"]).tolist()
                starts = [0, *ends[:-1]]
                sums = [crc32_of(ids[a:b]) for a, b in zip(starts, ends)]
                rows = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["shard"]] * rows, pa.int32()),
                        pa.array([block["block"]] * rows, pa.int32()),
                        *(pa.array(x, pa.int64()) for x in (block["doc_ids"], starts, block["doc_tokens"], sums)),
                    ],
                    ["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    docs = blocks.drop("rule_lengths", "n_tokens").mapInArrow(
        decode, "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    # One row for each shard at most goes through the window without partitions.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    shards = shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("shard_start"))
    in_shard = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("shard", "block", in_shard.alias("block_start")).join(shards, "shard")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of the folder's documents as grammar-compressed files and read them back."""
    folder = work_folder(spark, "token-ids")
    write_ids(read_table(spark, data_dir, "documents"), folder)
    return read_ids(spark, folder)
