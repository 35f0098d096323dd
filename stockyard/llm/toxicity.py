"""A toxicity classifier that sees through gaps and inserted characters.

Words are compared by a subsequence string kernel: the runs of four letters that
both contain in order, each discounted by the gaps in it.  A word's start and end
count as letters, so words of two and three letters have such runs too.  A support vector
machine works on Nystroem features, the kernel values against landmark words
made orthogonal.  It learns words from labelled texts; a text is judged by its
worst word, by how many bad ones it has, and by its length.  The fitted machine is linear in the subsequences, so it folds
into one table of their weights, and scoring a word never touches the landmarks.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.samples import held_out, labelled_sample
from stockyard.llm.words import split_words, text_slices
from stockyard.session import read_table

#: Letters told apart; letters that a subsequence of four spans at most; discount for each letter skipped.
LETTERS = 40
SPAN = 6
DECAY = 0.6
LANDMARKS = 1000
TRAINING_WORDS = 4000
#: Toxic texts without another toxic word that make a rare word of theirs one.
LEAST_TEXTS = 3

_STEPS = [(a, b, c) for c in range(3, SPAN) for b in range(2, c) for a in range(1, b)]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letters of the words, lower-cased, others left out; and each code's word.

    Each word has the code 0 before and after its letters.
    """
    text = "".join(f"\n{word}\n" for word in words).lower()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    mark = points == 10
    owner = (np.cumsum(mark) - 1) // 2
    letter = mark | ((points >= 97) & (points <= 122)) | ((points >= 0xDF) & (points != 0xF7))
    codes = np.where(mark, 0, np.where(points < 123, points - 96, 27 + points % (LETTERS - 27)))
    return codes[letter].astype(np.int64), owner[letter]


def _subsequences(codes: np.ndarray, owner: np.ndarray):
    """Each (word, subsequence, discount) of four letters in order, at most SPAN letters apart."""
    for a, b, c in _STEPS:
        if len(codes) > c:
            same = owner[:-c] == owner[c:]
            found = ((codes[:-c] * LETTERS + codes[a : a - c]) * LETTERS + codes[b : b - c]) * LETTERS + codes[c:]
            yield owner[:-c][same], found[same], DECAY ** (c - 3)


def _norms(codes: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """Length of a word's vector if all its subsequences differ; it depends on the number of letters only."""
    letters = np.bincount(owner, minlength=words)
    squares = sum(np.maximum(letters - c, 0) * DECAY ** (2 * (c - 3)) for _, _, c in _STEPS)
    return np.sqrt(np.maximum(squares, 1.0))


def subsequence_vectors(words: list[str], width: int = 2048):
    """Words as rows over the subsequences that occur among them, `width` columns at a time.

    Yields (subsequences, dense block), so that memory does not grow with their number.
    """
    codes, owner = _letters(words)
    parts = list(_subsequences(codes, owner))
    if not parts:
        return
    rows, found = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    weights = np.concatenate([np.full(len(p[0]), p[2]) for p in parts]) / _norms(codes, owner, len(words))[rows]
    order = np.argsort(found, kind="stable")
    rows, weights = rows[order], weights[order]
    used, starts = np.unique(found[order], return_index=True)
    starts = np.append(starts, len(rows))
    for at in range(0, len(used), width):
        bounds = starts[at : at + width + 1]
        part = slice(bounds[0], bounds[-1])
        block = np.zeros((len(words), len(bounds) - 1), np.float32)
        np.add.at(block, (rows[part], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))), weights[part])
        yield used[at : at + width], block


def kernel(words: list[str], marks: np.ndarray) -> np.ndarray:
    """Subsequence kernel of all words with those at the positions `marks`."""
    return sum((block @ block[marks].T for _, block in subsequence_vectors(words)), np.zeros((len(words), len(marks)), np.float32))


@dataclass
class ToxicWords:
    """Margin of a word: its subsequences' weights; score of a text: a logistic curve over its evidence."""

    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: largest word margin, positive margins in all, words, and 1.

        Runs of single letters count as a word too.
        """
        words = split_words(texts)
        counts = np.diff(words.offsets)
        best, total = np.full(len(counts), -1.0), np.zeros(len(counts))
        if len(words.index):
            margins = np.maximum(self.of_words(words.vocabulary), -1.0)[words.index]
            full, owner = counts > 0, np.repeat(np.arange(len(counts)), counts)
            best[full] = np.maximum.reduceat(margins, words.offsets[:-1][full])
            total += np.bincount(owner, np.maximum(margins, 0), len(counts))
            short = np.fromiter((len(w) == 1 and w.isalpha() for w in words.vocabulary), bool, len(words.vocabulary))
            spots = np.flatnonzero(short[words.index])
            runs = np.split(spots, np.flatnonzero((np.diff(spots) > 1) | (np.diff(owner[spots]) > 0)) + 1)
            runs = [r for r in runs if len(r) >= 2]
            if runs:
                joined = self.of_words(["".join(words.vocabulary[words.index[i]] for i in r) for r in runs])
                rows = owner[[r[0] for r in runs]]
                np.maximum.at(best, rows, joined)
                np.add.at(total, rows, np.maximum(joined, 0))
        return np.column_stack([best, np.minimum(total, 5), np.log1p(counts), np.ones(len(counts))])

    def of_words(self, words: list[str]) -> np.ndarray:
        codes, owner = _letters(words)
        total = np.zeros(len(words))
        for rows, found, discount in _subsequences(codes, owner):
            total += discount * np.bincount(rows, self.weights[found], len(words))
        return total / _norms(codes, owner, len(words)) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -30, 30)))


def _teaching_words(texts: list[str], labels: list[int]) -> tuple[list[str], list[str]]:
    """Words that make texts toxic, and all words of other texts, common ones first.

    A toxic word is one that other texts lack and that a hundredth of the toxic texts hold,
    or LEAST_TEXTS of them that hold no word taught before it.  So a rare insult counts where it
    is the only one, and rare words that merely stand beside insults are not taught.
    """
    toxic, clean = {}, Counter()
    for number, (text, label) in enumerate(sorted(set(zip(texts, labels)))):
        words = {w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in text.lower().split()}
        if label:
            for word in words:
                toxic.setdefault(word, set()).add(number)
        else:
            clean.update(words)
    holders = {w: t for w, t in toxic.items() if len(w) >= 2 and len(t) >= max(LEAST_TEXTS, 20 * clean[w])}
    bad = sorted((w for w, t in holders.items() if len(t) >= 0.01 * sum(labels)), key=lambda w: (-len(holders[w]), w))
    explained = set().union(*(holders[w] for w in bad))
    queue = [(-len(t), w) for w, t in holders.items() if len(t) < 0.01 * sum(labels)]
    heapq.heapify(queue)
    while queue:
        count, word = heapq.heappop(queue)
        left = len(holders[word] - explained)
        if left == -count:
            bad.append(word)
            explained |= holders[word]
        elif left >= LEAST_TEXTS:
            heapq.heappush(queue, (-left, word))
    return bad[:TRAINING_WORDS], sorted((w for w in clean if len(w) >= 2), key=lambda w: (-clean[w], w))


def _fit_words(bad: list[str], good: list[str], ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of subsequences and bias of a support vector machine that tells the words apart."""
    signs = np.repeat([1.0, -1.0], [len(bad), len(good)])
    # Landmarks: the toxic words that most texts share, and other words of all kinds.
    marks = np.concatenate([np.arange(len(bad))[: LANDMARKS // 2], np.arange(len(bad), len(signs), max(1, 2 * len(good) // LANDMARKS))])
    # Nystroem: K(words, marks) K(marks, marks)^(-1/2)
    likeness = kernel([*bad, *good], marks).astype(float)
    values, basis = np.linalg.eigh(likeness[marks])
    keep = values > 1e-4 * values.max()
    root = basis[:, keep] / np.sqrt(values[keep])
    design = np.column_stack([likeness @ root, np.ones(len(signs))])
    balance = np.where(signs > 0, 0.5 / len(bad), 0.5 / len(good))
    solution = np.zeros(design.shape[1])
    for _ in range(30):  # squared hinge loss: Newton steps on the words inside the margin
        inside = signs * (design @ solution) < 1
        part = design[inside] * balance[inside, None]
        update = np.linalg.solve(part.T @ design[inside] + ridge * np.eye(design.shape[1]), part.T @ signs[inside])
        if np.abs(update - solution).max() < 1e-9:
            break
        solution = update
    table = np.zeros(LETTERS**4)
    for used, block in subsequence_vectors([*bad, *good]):
        table[used] = block[marks].T @ (root @ solution[:-1])
    return table, float(solution[-1])


def fit(texts: list[str], labels: list[int], rounds: int = 3) -> ToxicWords:
    """Fit on labelled texts; without toxic words to learn from, every text scores near 0.

    Each round adds the harmless words that the last one found most toxic.
    """
    bad, known = _teaching_words(texts, labels)
    if not bad or not known:
        return ToxicWords(np.zeros(LETTERS**4), -1.0, np.array([0.0, 0.0, 0.0, -5.0]))
    good = known[: TRAINING_WORDS // 4] + known[TRAINING_WORDS // 4 :: max(1, 2 * len(known) // TRAINING_WORDS)]
    for _ in range(rounds):
        model = ToxicWords(*_fit_words(bad, good), np.zeros(4))
        margins = model.of_words(known)
        worst = np.argsort(-margins)[: TRAINING_WORDS // 4]
        good = list(dict.fromkeys([*good, *(known[i] for i in worst if margins[i] > -0.5)]))
    parts = [pa.array(texts[at : at + 500], pa.large_string()) for at in range(0, len(texts), 500)]
    evidence, target = np.concatenate([model.evidence(part) for part in parts]), np.array(labels)
    for _ in range(25):  # logistic regression by Newton steps
        chance = 1 / (1 + np.exp(-np.clip(evidence @ model.curve, -30, 30)))
        slope = evidence.T @ (target - chance) - 0.01 * model.curve
        model.curve = model.curve + np.linalg.solve((evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.01 * np.eye(4), slope)
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score >= 0.5) of each row of docs (doc_id, text).

    Only the text is used; null and empty texts have no toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_slices(batches):
            scores = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the folder's toxicity labels and score all its documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit(*labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic")))
