"""Packing encoded documents into training sequences with few gaps.

Hierarchical residual packing: every partition packs its pieces by best fit
(longest first, each into the fullest sequence that still has room) and emits
the sequences that are nearly full.  The others stay together as single items
and go on to the next level, where fewer, merged partitions pack them again,
until one group is left.  Only (length, group number) pairs move between
levels, never texts or ids; at the end each piece's ids get their place.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.storage import stored
from stockyard.llm.tokens import crc32_of, encoder, tokenizer_path
from stockyard.llm.words import text_slices
from stockyard.session import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed at once: a level's groups hold about so many items.
GROUP_ITEMS = 200_000
#: A sequence with at most this share free is emitted below the last level.
NEARLY_FULL = 0.004
#: Most underfull sequences that a group passes on; the fullest of the rest are emitted.
PASSED_ON = 20_000

_PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
_CHECKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin, and each bin's filling.

    Open bins are held by free space, so an item finds the fullest bin that
    takes it by one look-up in at most `capacity` levels.
    """
    bins = np.empty(len(lengths), np.int64)
    filled: list[int] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect.bisect_left(levels, length)
        if at < len(levels):
            free = levels[at]
            chosen = by_free[free].pop()
            if not by_free[free]:
                levels.pop(at)
            filled[chosen] += length
        else:
            chosen, free = len(filled), capacity
            filled.append(length)
        bins[item] = chosen
        left = free - length
        if left:
            if not by_free[left]:
                bisect.insort(levels, left)
            by_free[left].append(chosen)
    return bins, np.array(filled, np.int64)


def encoded_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode each document, end it with `end_id`, cut what is longer than `capacity`.

    Null texts are empty and give one piece, the end id.  Repeated rows are
    documents of their own, told apart by `piece_id`.
    """

    def encode(batches):
        for batch in text_slices(batches):
            ids, offsets = encoder(path).encode(batch.column("text"), end_id)
            docs_of, pieces, starts, lengths = [], [], [], []
            for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                for piece, at in enumerate(range(begin, end, capacity)):
                    docs_of.append(row)
                    pieces.append(piece)
                    starts.append(at - begin)
                    lengths.append(min(capacity, end - at))
            bounds = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(docs_of, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths)),
                    pa.ListArray.from_arrays(bounds, pa.array(ids.view(np.int32))),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, _PIECES).withColumn(
        "piece_id", F.monotonically_increasing_id()
    )


def _pack_level(capacity: int, last: bool, nearly_full: float, passed_on: int):
    """Pack each partition's items; bins are named after their first item."""

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        items = pa.Table.from_batches(batches)
        ids = items.column("item").to_numpy()
        lengths = items.column("length").to_numpy()
        bins, filled = best_fit(lengths, capacity)
        first = np.full(len(filled), np.iinfo(np.int64).max)
        np.minimum.at(first, bins, ids)
        done = np.full(len(filled), True) if last else filled >= capacity * (1 - nearly_full)
        if (~done).sum() > passed_on:
            open_bins = np.flatnonzero(~done)
            done[open_bins[np.argsort(filled[open_bins], kind="stable")[passed_on:]]] = True
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        sizes = np.bincount(bins, minlength=len(filled))
        base = np.concatenate([[0], np.cumsum(filled)])[:-1]
        offsets = np.empty(len(ids), np.int64)
        offsets[order] = ends - lengths[order] - np.repeat(base, sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids, first[bins], offsets, filled[bins], done[bins])],
            ["item", "bin", "offset", "filled", "done"],
        )

    return pack


def pack_items(
    items: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = GROUP_ITEMS,
    fan_in: int = 8,
    nearly_full: float = NEARLY_FULL,
    passed_on: int = PASSED_ON,
) -> DataFrame:
    """Place items (piece_id, length <= capacity) in bins: piece_id, sequence_id, offset.

    The number of groups falls by `fan_in` from level to level, down to one.
    """
    level = items.select(F.col("piece_id").alias("item"), "length")
    groups = max(1, -(-level.count() // group_items))
    schema = "item long, bin long, offset long, filled long, done boolean"
    placed = None
    while True:
        dealt = level.repartition(groups, F.xxhash64("item")) if groups > 1 else level.repartition(1)
        packed = stored(
            dealt.mapInArrow(_pack_level(capacity, groups == 1, nearly_full, passed_on), schema), "packed-level"
        )
        if placed is None:
            placed = packed.select(F.col("item").alias("piece_id"), "bin", "offset", "done")
        else:
            moved = packed.select(
                F.col("item").alias("bin"), F.col("bin").alias("_bin"), F.col("offset").alias("_by"), F.col("done").alias("_done")
            )
            placed = placed.where("done").unionByName(
                placed.where("not done")
                .join(moved, "bin")
                .select("piece_id", F.col("_bin").alias("bin"), (F.col("offset") + F.col("_by")).alias("offset"), F.col("_done").alias("done"))
            )
        if groups == 1:
            return placed.select("piece_id", F.col("bin").alias("sequence_id"), "offset")
        level = packed.where("not done").groupBy(F.col("bin").alias("item")).agg(F.first("filled").alias("length"))
        groups = -(-groups // fan_in)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids, sequence_id
    and offset.  A sequence is the ids of its pieces in order of offset.
    Columns other than doc_id and text are ignored; an empty table gives no rows.
    """
    pieces = stored(encoded_pieces(docs, path or tokenizer_path(), capacity), "pieces")
    return pieces.join(pack_items(pieces, capacity), "piece_id").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with `ids_crc32` in place of their ids."""

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
            sums = pa.array([crc32_of(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
            place = batch.schema.get_field_index("ids")
            yield batch.set_column(place, "ids_crc32", sums)

    return packed.mapInArrow(check, _CHECKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the folder's documents table; the ids are given as checksums."""
    return with_checksums(pack_documents(read_table(spark, data_dir, "documents")))
