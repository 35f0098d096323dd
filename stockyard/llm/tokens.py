"""Encoding whole texts with a public tokenizer, one distinct word at a time.

The tokenizers used here split at white space before they merge symbols, so a
text's ids are the ids of its words, one after another.  Words repeat, so a
worker encodes each once and looks the others up, by 64-bit hashes: a worker
outlives its task, so what it keeps must be small.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stockyard.llm.words import split_words, word_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words that a worker keeps encoded; past that it starts afresh.
KEPT_WORDS = 1_200_000
#: Words of letters that are encoded as one text.
JOINED_WORDS = 200
#: New words taken at once, which bounds the memory that the tokenizer holds.
LEARNT_WORDS = 40_000


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The tokenizer's path in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


class _Numbers:
    """Numbers kept by 64-bit key in sorted arrays; 16 bytes each."""

    def __init__(self):
        self._keys = np.zeros(0, np.uint64)
        self._values = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where it is not known."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._values[at], -1)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        keys, values = np.concatenate([self._keys, keys]), np.concatenate([self._values, values])
        order = np.argsort(keys, kind="stable")
        self._keys, self._values = keys[order], values[order]


class WordEncoder:
    """Encodes columns of text; equal to encoding each text whole, without special tokens.

    Words that differ in capitals or a closing comma or stop only share one form,
    where the tokenizer allows it.  A form is encoded once.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._kept_words = kept_words
        self._lowers = bool(self._tokenizer.normalizer) and self._tokenizer.normalizer.normalize_str("A") == "a"
        whole, *parts = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("abcd,.", "abcd", ",."))
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str("abcd,") if self._tokenizer.pre_tokenizer else ()
        signs = [self._tokenizer.encode(sign, add_special_tokens=False).ids for sign in ",."]
        # Whether a closing comma or stop is an id of its own.
        self._cuts_signs = len(splits) == 2 and whole == parts[0] + parts[1] and all(len(ids) == 1 for ids in signs)
        self._sign_ids = np.array([0, *(ids[0] for ids in signs)] if self._cuts_signs else [0, 0, 0], np.uint32)
        self._word_ends = self._marked_ends()
        self._seen: set[str] = set()
        #: Letters that the tokenizer does not take as one: its normalizer may split off a mark, which joins a sign after it.
        self._unsafe: set[str] = set()
        self._clear()

    def _marked_ends(self) -> np.ndarray | None:
        """For each id whether it ends a word, if the vocabulary marks that."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[at for token, at in vocabulary.items() if token.endswith(suffix)]] = True
        return ends

    def _find_unsafe(self, words: list[str]) -> None:
        """Try each new letter of the words before a comma."""
        new = {c for c in set("".join(words)) - self._seen if not c.isascii() and c.isalpha()}
        self._seen |= new
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        for letter in new:
            text = f"a{letter},"
            parts = splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
            if len(parts) != 2 or parts[1][0] != ",":
                self._unsafe.add(letter)

    def _clear(self) -> None:
        #: word -> 3 * number of its form + (0, or 1 for a closing comma, 2 for a stop)
        self._known = _Numbers()
        self._forms = _Numbers()
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encoded(self, forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all forms, one after another, and the number of ids of each."""
        coded = [e.ids for e in self._tokenizer.encode_batch_fast(forms, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum())), lengths

    def _encoded_letters(self, forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for forms of letters only; joined texts are cut where the ids mark a word's end."""
        if self._word_ends is None:
            return self._encoded(forms)
        groups = [forms[at : at + JOINED_WORDS] for at in range(0, len(forms), JOINED_WORDS)]
        ids, lengths = self._encoded([" ".join(group) for group in groups])
        ends = np.flatnonzero(self._word_ends[ids])
        held = np.diff(np.searchsorted(ends, np.concatenate([[0], np.cumsum(lengths)])))
        # Each form ends at least one word, so equal numbers mean one word for each form.
        if held.tolist() != list(map(len, groups)):
            return self._encoded(forms)
        return ids, np.diff(ends, prepend=-1)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words that are not known yet; returns their numbers."""
        forms, plains, places, signs = {}, [], [], []
        if self._cuts_signs:
            self._find_unsafe(words)
        for word in words:
            form, sign = word.lower() if self._lowers and word.isascii() else word, 0
            safe = form.isascii() or self._unsafe.isdisjoint(form)
            plain = safe and form.isalpha()
            if safe and not plain and self._cuts_signs and form[-1] in ",." and form[:-1].isalpha():
                form, sign, plain = form[:-1], 1 + (form[-1] == "."), True
            place = forms.setdefault(form, len(forms))
            if place == len(plains):
                plains.append(plain)
            places.append(place)
            signs.append(sign)
        listed, plains = list(forms), np.array(plains, bool)
        keys = word_hashes(listed)
        numbers = self._forms.find(keys)
        for encode, chosen in ((self._encoded_letters, plains), (self._encoded, ~plains)):
            new = np.flatnonzero((numbers < 0) & chosen)
            if len(new):
                ids, lengths = encode([listed[i] for i in new])
                numbers[new] = len(self._starts) + np.arange(len(new))
                self._forms.add(keys[new], numbers[new])
                self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
                self._lengths = np.concatenate([self._lengths, lengths])
                self._ids = np.concatenate([self._ids, ids])
        return 3 * numbers[places] + np.array(signs)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end_id`, and the offsets at which texts start."""
        words = split_words(texts)
        if len(self._known) + len(words.vocabulary) > self._kept_words:
            self._clear()
        keys = word_hashes(words.vocabulary)
        numbers = self._known.find(keys)
        new = np.flatnonzero(numbers < 0)
        for at in range(0, len(new), LEARNT_WORDS):
            part = new[at : at + LEARNT_WORDS]
            numbers[part] = self._learn([words.vocabulary[i] for i in part])
        self._known.add(keys[new], numbers[new])
        form, sign = np.divmod(numbers, 3)
        starts, sign = self._starts[form][words.index], sign[words.index]
        lengths = self._lengths[form][words.index] + (sign > 0)
        before = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - before[:-1], lengths) + np.arange(int(before[-1]))
        signed = np.flatnonzero(sign)
        last = before[signed + 1] - 1
        places[last] = 0
        found = self._ids[places]
        found[last] = self._sign_ids[sign[signed]]
        ends = before[words.offsets]
        rows = len(ends) - 1
        ids = np.insert(found, ends[1:], np.uint32(end_id))
        return ids, ends + np.arange(rows + 1)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
    return WordEncoder(path)


def crc32_of(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
