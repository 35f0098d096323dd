"""Vectorised splitting of text columns into words, and hashes of words and shingles.

A word is a run of characters other than ASCII white space.  All functions
work on whole Arrow batches inside Spark tasks; memory is bounded by
`text_slices`, which cuts a batch into pieces of about `SLICE_BYTES` of text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of several texts: word i of text t is vocabulary[index[offsets[t] + i]]."""

    vocabulary: list[str]
    index: np.ndarray
    offsets: np.ndarray


def give_back_memory() -> None:
    """Return freed memory to the system: a Python worker outlives its task, and the next stage shares the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps it otherwise
    if trim:
        trim(0)


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
    give_back_memory()


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not full.all():
        flat = flat.filter(pa.array(full))
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
    coded = flat.dictionary_encode()
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), offsets)


def word_hashes(vocabulary: list[str], lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; `lower` lower-cases A-Z first."""
    words = (w.encode().lower() for w in vocabulary) if lower else vocabulary
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX2
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingles(words: Words, size: int, lower: bool = False) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words.

    A shorter text has one shingle, all its words; one without words has none.
    """
    hashes = word_hashes(words.vocabulary, lower)[words.index] if len(words.index) else np.empty(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for shift in range(size):
        rolled = mix(rolled + hashes[shift : shift + len(rolled)])
    out = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - start >= size:
            out.append(np.unique(rolled[start : end - size + 1]))
        else:
            one = np.zeros(min(1, end - start), np.uint64)
            for value in hashes[start:end]:
                one = mix(one + value)
            out.append(mix(one + np.uint64(end - start)))
    return out
