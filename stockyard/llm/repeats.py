"""Find passages that repeat a few words over and over, and collapse them to one round.

A run is a stretch of words with a period: words that many places apart are
the same.  Every run contains squares, two equal halves side by side.  They
are caught online: once a block of 1, 2, 4, ... words is complete, a catcher
watches for it to return within the next few block lengths.  When it does,
both places are compared word by word to the left and, as words are appended,
to the right; a square found so grows into its whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from stockyard.llm.words import Words, mix, split_words, text_slices

#: Words appended at once; bounds the memory beside the text itself.
APPENDED = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))


def _within(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether one of the stretches (starts, ends) covers first to last."""
    if not len(starts):
        return np.zeros(len(first), bool)
    order = np.argsort(starts, kind="stable")
    at = np.searchsorted(starts[order], first, side="right") - 1
    return (at >= 0) & (np.maximum.accumulate(ends[order])[at] >= last)


class SquareCatcher:
    """Runs of a growing sequence of whole numbers.  A negative number ends all runs, like the end of a text."""

    def __init__(self):
        self._words = np.zeros(0, np.int64)
        self._sums = np.zeros(1, np.uint64)  # sums of word times power of the base, for hashes of any stretch
        self._powers = np.ones(1, np.uint64)
        self._since = np.zeros(0, np.int64)  # words since the last negative number
        #: start, end and period of each comparison that became a square or may still become one
        self._caught = np.zeros((3, 0), np.int64)

    def _equal(self, left: np.ndarray, right: np.ndarray, size) -> np.ndarray:
        """Whether the stretches of `size` words at `left` and at the later `right` are the same."""
        sums = self._sums
        return (sums[left + size] - sums[left]) * self._powers[right - left] == sums[right + size] - sums[right]

    def _grown(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from `left` on equal those from `right` on."""
        total, known = np.zeros_like(right), len(self._words)
        longest = int((known - right).max(initial=0))
        for step in (1 << b for b in range(longest.bit_length() - 1, -1, -1)):
            fits = np.flatnonzero(right + total + step <= known)
            total[fits[self._equal(left[fits] + total[fits], right[fits] + total[fits], step)]] += step
        return total

    def _grown_back(self, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
        """How many words before `left` equal those before `right`; fewer than `limit`, a power of two."""
        total, step = np.zeros_like(left), limit // 2
        while step:
            fits = np.flatnonzero(left - total >= step)
            total[fits[self._equal(left[fits] - total[fits] - step, right[fits] - total[fits] - step, step)]] += step
            step //= 2
        return total

    def append(self, words: np.ndarray) -> None:
        """Add words and catch the squares that they complete."""
        old, new = len(self._words), len(words)
        self._words = np.concatenate([self._words, words])
        powers = np.full(new, _BASE)
        powers[:1] *= self._powers[-1]
        self._powers = np.concatenate([self._powers, np.multiply.accumulate(powers)])
        terms = mix(words.astype(np.uint64) + _BASE) * self._powers[old : old + new]
        self._sums = np.concatenate([self._sums, self._sums[-1] + np.add.accumulate(terms)])
        at = np.arange(old, old + new)
        ends = np.maximum.accumulate(np.where(words < 0, at, at[0] - 1 - (self._since[-1] if old else 0) if new else 0))
        self._since = np.concatenate([self._since, at - ends])

        start, end, period = self._caught
        going = np.flatnonzero(end == old)
        end[going] += self._grown(end[going] - period[going], end[going])
        block = 1
        while 3 * block - 1 <= old + new:
            if not self._watch(block, old):
                break
            block *= 2
        start, end, period = self._caught
        self._caught = self._caught[:, (end - start >= 2 * period) | (end == old + new)]

    def _watch(self, block: int, old: int) -> bool:
        """Compare the windows of `block` words that the new words complete with the blocks watched there.

        A catcher waits for its block at distances 2 * block - 1 to 4 * block - 2, so a window meets two
        of them.  Any square of such a period holds a whole block in its first half.
        """
        nearest = 2 * block - 1
        windows = np.arange(max(old - block + 1, nearest), len(self._words) - block + 1)
        windows = windows[self._since[windows] > nearest]
        for back in (0, block):
            watched = (windows - nearest) // block * block - back
            seen, watched = windows[watched >= 0], watched[watched >= 0]
            hits = np.flatnonzero(self._equal(watched, seen, block))
            seen, watched = seen[hits], watched[hits]
            # The block before returned at the same distance: that comparison has already been taken up.
            inner = np.flatnonzero(watched >= block)
            again = inner[self._equal(watched[inner] - block, seen[inner] - block, block)]
            fresh = np.setdiff1d(np.arange(len(seen)), again, assume_unique=True)
            # Inside a run of a short period every multiple of the period returns; they are the same run.
            start, end, period = self._caught
            short = period <= block
            fresh = fresh[~_within(start[short], end[short], watched[fresh], seen[fresh] + block)]
            seen, watched = seen[fresh], watched[fresh]
            first = watched - self._grown_back(watched, seen, block)
            last = seen + block + self._grown(watched + block, seen + block)
            distance = seen - watched
            useful = (last - first >= 2 * distance) | (last == len(self._words))
            self._caught = np.concatenate([self._caught, np.stack([first, last, distance])[:, useful]], axis=1)
        return len(windows) > 0

    def runs(self, exponent: int = 2, least_words: int = 2) -> np.ndarray:
        """Start, length and period of the runs so far that hold `exponent` periods and `least_words` words, in order."""
        start, end, period = self._caught
        squares = self._caught[:, end - start >= 2 * period]
        # Multiples of a run's period cover the same words; the smallest is its period.
        squares = squares[:, np.lexsort(squares[[2, 1, 0]])]
        squares = squares[:, (np.diff(squares[:2], axis=1, prepend=-1) != 0).any(axis=0)]
        start, end, period = squares
        chosen = squares[:, end - start >= np.maximum(exponent * period, least_words)]
        found = []
        for first, last, distance in chosen.T.tolist():
            # Hashes found the stretch; the words themselves decide.
            breaks = np.flatnonzero(self._words[first : last - distance] != self._words[first + distance : last])
            edges = [-1, *breaks.tolist(), last - distance - first]
            for a, b in zip(edges, edges[1:]):
                length = b - a - 1 + distance
                if length >= max(exponent * distance, least_words):
                    found.append((first + a + 1, length, distance))
        return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def word_runs(words: Words, exponent: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs (start among all words, length, period) of several texts, and the number of the text of each."""
    rows = len(words.offsets) - 1
    catcher = SquareCatcher()
    parted = np.insert(words.index, words.offsets[1:], -1 - np.arange(rows))
    for at in range(0, len(parted), APPENDED):
        catcher.append(parted[at : at + APPENDED])
    runs = catcher.runs(exponent, least_words)
    text = np.searchsorted(words.offsets[1:] + np.arange(rows), runs[:, 0])
    runs[:, 0] -= text  # one mark stands before each later text
    return runs, text


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that a run repeats, joined by single spaces."""
    edges = np.zeros(len(words.index) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    flat = pa.array(words.vocabulary, pa.large_string()).take(pa.array(words.index[kept]))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), flat), pa.scalar(" ", pa.large_string()))


def collapse_runs(docs: DataFrame, exponent: int = 4, least_words: int = 6) -> DataFrame:
    """Collapse each run of at least `exponent` periods and `least_words` words to its first period.

    Returns all columns of `docs`, with the words of the new `text` joined by
    single spaces, and `runs`: start (number of its first word in the old
    text, from 0), length and period in words, by start and period.  A column
    of that name is replaced.  A null text stays null and has no runs.
    """
    kept = [c for c in docs.columns if c != "runs"]
    schema = StructType([docs.schema[c] for c in kept]).add("runs", RUNS, False)

    def collapse(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            words = split_words(texts)
            runs, text = word_runs(words, exponent, least_words)
            new = pc.if_else(texts.is_valid(), _collapsed(words, runs), None).cast(texts.type)
            local = runs - np.stack([words.offsets[text], 0 * text, 0 * text], axis=1)
            entries = pa.StructArray.from_arrays([pa.array(c) for c in local.T], ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [new if c == "text" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), entries)], [*kept, "runs"])

    return docs.select(*kept).mapInArrow(collapse, schema)
