"""Personal data in texts: exact patterns, and a semi-Markov model that finds more.

Patterns give the base spans: e-mail and IP addresses, card and phone numbers.
A semi-Markov conditional random field then looks at every stretch of text with
digits or an @.  It scores whole candidate spans (their make-up, checksum, and
the words before them) and chooses boundaries and kinds together by dynamic
programming over spans of bounded length.  It learns from the base spans and
from credentials that texts name as such, and adds what it finds outside the
base spans, credentials above all.
"""

from __future__ import annotations

import hashlib
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.words import text_slices
from stockyard.session import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = 4
#: Pieces (words, numbers, signs) of a candidate span at most.
LONGEST = 14
#: Documents and stretches that the model is fitted on at most.
FITTED_DOCUMENTS = 4000
FITTED_STRETCHES = 900

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which saves trying every digit of a long one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ \t][^\s0-9@]*[0-9@]\S*)*")
_PIECE = re.compile(r"[^\W_]+|\s|[^\s]")
_NAMED = re.compile(r"(?i)(?:password|passwd|pwd|token|secret|api.?key)[\"']?\s*[=:]\s*[\"']?$")
_ACCESS_KEY = re.compile(r"[A-Z]{4}[A-Z0-9]{16}")
_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _address(value: str) -> bool:
    """Whether all parts between dots are numbers up to 255."""
    parts = [part.lstrip("0") for part in value.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, kind by kind, in code points."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = at + len(text[at:sign].rstrip(_LOCAL))
        match = _DOMAIN.match(text, sign) if start < sign else None
        if match:
            found.append((0, start, match.end()))
        at = match.end() if match else sign + 1
    for match in _IP.finditer(text):
        if _address(match[0]):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


@lru_cache(maxsize=100_000)
def _span_features(value: str) -> tuple[float, ...]:
    digits = _DIGIT.sub("", value)
    letters = sum(map(str.isalpha, value))
    plain = value.isalnum() and value.isascii()
    return (
        1.0,
        value.count("@") == 1 and "." in value.partition("@")[2] and " " not in value,
        value[-1].isalnum() and value[0] not in " \"'=(",
        value.count(".") == 3 and len(digits) + 3 == len(value) and _address(value),
        not letters and 16 <= len(digits) <= 19 and luhn(digits),
        value[0] == "+" and not letters and 8 <= len(digits) <= 15,
        plain and len(value) >= 16 and bool(digits) and letters > 0,
        plain and len(value) >= 12 and all(c in "0123456789abcdef" for c in value),
        plain and len(value) >= 16 and value.isupper(),
        len(value) / 20,
        len(digits) / len(value),
        " " in value,
    )


_FEATURES = 12 + 3


def stretches(text: str):
    """(start, piece ends) of every stretch of neighbouring words that hold a digit or an @."""
    for match in _STRETCH.finditer(text):
        yield match.start(), [match.start(), *(m.end() for m in _PIECE.finditer(text, match.start(), match.end()))]


def candidates(text: str, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Candidate spans of a stretch as (first piece, last piece + 1), by their end, and their features."""
    spans, rows = [], []
    following = [text[b : b + 1] for b in bounds]
    before = [bool(_NAMED.search(text, max(0, b - 24), b)) for b in bounds[:-1]]
    for end in range(1, len(bounds)):
        if following[end - 1].isspace():
            continue
        for start in range(max(0, end - LONGEST), end):
            if following[start].isspace():
                continue
            value = text[bounds[start] : bounds[end]]
            if len(value) > 400:
                continue
            outside = text[bounds[start] - 1 : bounds[start]]
            rows.append((*_span_features(value), before[start], outside.isalnum() or outside in "._%+-" and outside != "", following[end].isalnum()))
            spans.append((start, end))
    return np.array(spans, int).reshape(-1, 2), np.array(rows, float).reshape(-1, _FEATURES)


def best_spans(weights: np.ndarray, spans: np.ndarray, rows: np.ndarray, pieces: int) -> list[tuple[int, int, int]]:
    """(kind, first piece, last piece + 1) of the best segmentation; pieces outside spans score 0."""
    scores = rows @ weights
    kinds = scores.argmax(axis=1)
    top = scores.max(axis=1)
    best, back = [0.0] * (pieces + 1), [None] * (pieces + 1)
    by_end: dict[int, list[int]] = {}
    for at in np.flatnonzero(top > 0).tolist():
        by_end.setdefault(int(spans[at, 1]), []).append(at)
    for end in range(1, pieces + 1):
        best[end] = best[end - 1]
        for at in by_end.get(end, ()):
            total = best[spans[at, 0]] + top[at]
            if total > best[end]:
                best[end], back[end] = total, at
    found, end = [], pieces
    while end:
        at = back[end]
        if at is None:
            end -= 1
        else:
            found.append((int(kinds[at]), int(spans[at, 0]), end))
            end = int(spans[at, 0])
    return found[::-1]


def _taught(text: str) -> set[tuple[int, int, int]]:
    """Spans to learn from: base spans, and long values that the text names as credentials."""
    found = set(base_spans(text))
    for match in re.finditer(r"(?<![^\W_])[A-Za-z0-9]{12,}(?![^\W_])", text):
        mixed = not match[0].isalpha() and not match[0].isdigit()
        if mixed and (_NAMED.search(text, max(0, match.start() - 24), match.start()) or _ACCESS_KEY.fullmatch(match[0])):
            found.add((4, *match.span()))
    return found


def fit(texts: list[str], steps: int = 60) -> np.ndarray:
    """Maximise the likelihood of the taught segmentations; returns weights by feature and kind."""
    lessons = []
    for text in texts:
        taught = _taught(text)
        for _, bounds in stretches(text):
            if len(lessons) == FITTED_STRETCHES or len(bounds) > 60:
                continue
            spans, rows = candidates(text, bounds)
            place = {b: i for i, b in enumerate(bounds)}
            marked = {(place.get(s), place.get(e)): k for k, s, e in taught if bounds[0] <= s and e <= bounds[-1]}
            truth = np.array([marked.get(tuple(s), -1) for s in spans.tolist()], int)
            lessons.append((spans, rows, truth, len(bounds) - 1))
    weights = np.zeros((_FEATURES, len(KINDS)))
    spread = np.full_like(weights, 1e-8)
    for _ in range(steps if lessons else 0):
        slope = -0.02 * weights
        for spans, rows, truth, pieces in lessons:
            if not len(spans):
                continue
            scores = rows @ weights
            top = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.zeros(pieces + 1), np.zeros(pieces + 1)
            starts, ends = spans[:, 0], spans[:, 1]
            firsts = np.searchsorted(ends, np.arange(pieces + 2))  # candidates come by their end
            for end in range(1, pieces + 1):
                part = slice(firsts[end], firsts[end + 1])
                ahead[end] = np.logaddexp.reduce([ahead[end - 1], *(ahead[starts[part]] + top[part])])
            order = np.argsort(starts, kind="stable")
            lasts = np.searchsorted(starts[order], np.arange(pieces + 1))
            for start in range(pieces - 1, -1, -1):
                part = order[lasts[start] : lasts[start + 1]]
                behind[start] = np.logaddexp.reduce([behind[start + 1], *(behind[ends[part]] + top[part])])
            chance = np.exp(ahead[starts][:, None] + scores + behind[ends][:, None] - ahead[-1])
            right = np.zeros_like(chance)
            right[truth >= 0, truth[truth >= 0]] = 1
            slope += rows.T @ (right - chance)
        spread += slope**2
        weights += 0.8 * slope / np.sqrt(spread)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Base spans, and base and added spans together, by kind and start."""
    base = base_spans(text)
    added = []
    for _, bounds in stretches(text):
        for kind, first, last in best_spans(weights, *candidates(text, bounds), len(bounds) - 1):
            start, end = bounds[first], bounds[last]
            if all(end <= s or e <= start for _, s, e in base):
                added.append((kind, start, end))
    return base, sorted([*base, *added])


def spans_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def fitted(docs: DataFrame, documents: int = FITTED_DOCUMENTS) -> np.ndarray:
    """Fit on up to `documents` texts with digits, of at most 20,000 characters, chosen by the hash of doc_id."""
    some = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000)).select("doc_id", "text")
    return fit([r["text"] for r in some.orderBy(F.xxhash64("doc_id"), "text").limit(documents).collect()])


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, a count for each base kind, base_sha256 and spans for each row of docs (doc_id, text).

    `spans` lists kind:start:end, comma-joined; base_sha256 is the SHA-256 of
    such a list of the base spans alone.  Null texts are empty.
    """

    def find(batches):
        for batch in text_slices(batches):
            counts, sums, lists = [], [], []
            for text in batch.column("text").to_pylist():
                base, spans = all_spans(text or "", weights)
                counts.append([sum(k == kind for k, _, _ in base) for kind in range(BASE_KINDS)])
                sums.append(hashlib.sha256(spans_text(base).encode()).hexdigest())
                lists.append(spans_text(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(BASE_KINDS)), pa.array(sums), pa.array(lists)],
                ["doc_id", *(f"n_{k}" for k in KINDS[:BASE_KINDS]), "base_sha256", "spans"],
            )

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def redacted(text: str, weights: np.ndarray) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in all_spans(text, weights)[1]):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, -end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` with personal data in `text` replaced by the kinds' names; null texts stay null."""
    text = docs.columns.index("text")

    def redact(batches):
        for batch in text_slices(batches):
            clean = [t if t is None else redacted(t, weights) for t in batch.column(text).to_pylist()]
            yield batch.set_column(text, batch.schema.field(text), pa.array(clean, batch.schema.field(text).type))

    return docs.mapInArrow(redact, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all of the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, fitted(docs))
