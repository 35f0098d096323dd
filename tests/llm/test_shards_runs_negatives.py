"""Curve shards, repeated runs and hard negatives against plain versions on small rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm.negatives import embedding_negatives, packed_products
from stockyard.llm.repeats import SquareCatcher, collapse_runs
from stockyard.llm.sharding import hilbert_index, shard_documents, write_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("axes,bits", [(1, 3), (2, 3), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = [a.ravel() for a in np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij")]
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << axes * bits))
    path = np.stack(cells, axis=1)[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_narrow(spark, tmp_path):
    rows = [(i, f"text {i}", ["de", "en", None][i % 3], f"src{i % 7}", (i * 37) % 900) for i in range(600)]
    rows += [(5, "text 5", "en", "src1", 3)] * 200 + [(None, None, None, None, None), (9, "", "", "", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("slot", F.lit("old")).withColumn("row", F.lit(1)).repartition(5)
    sharded = shard_documents(docs, shards=8)
    assert sharded.columns == [*docs.columns[:5], "row", "shard", "slot"]
    got = sharded.collect()
    assert sorted(str(tuple(r)[:5]) for r in got) == sorted(map(str, rows))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {100, 101}
    # A filter on one column meets fewer shards than an order by chance would give it.
    met = [len({r.shard for r in got if r.source == f"src{k}" and r.lang == "de"}) for k in range(7)]
    assert np.mean(met) <= 4
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 8


def test_an_empty_table_has_no_shards(spark):
    assert shard_documents(spark.createDataFrame([], DOCS)).count() == 0


def _plain_runs(x, exponent, least):
    found = {}
    for p in range(1, len(x) // 2 + 1):
        at = 0
        while at + p < len(x):
            end = at
            while end + p < len(x) and x[end] == x[end + p] and x[end] >= 0:
                end += 1
            if end - at >= p:
                found.setdefault((at, end - at + p), p)  # the smallest period comes first
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items() if n >= max(exponent * p, least)), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_runs_equal_a_plain_search_however_words_arrive(step):
    random = np.random.default_rng(step)
    for _ in range(150):
        x = random.integers(0, random.integers(1, 5), random.integers(1, 120))
        start, period = random.integers(0, len(x)), random.integers(1, 12)
        x[start:] = np.resize(x[start : start + period], len(x) - start)
        if random.random() < 0.5:
            x[random.integers(0, len(x))] = -3
        catcher = SquareCatcher()
        for at in range(0, len(x), step):
            catcher.append(x[at : at + step])
        for exponent, least in ((2, 2), (4, 6)):
            assert [tuple(r) for r in catcher.runs(exponent, least).tolist()] == _plain_runs(x.tolist(), exponent, least)


def test_collapsed_texts(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = ["go  now " * 9 + "stop", "a a a a a", "a a a a a a", None, "", " \t\n", f"{long} {'x y z ' * 2000}", "b\u00a0b " * 6]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(1, texts[1], "old")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    assert got.columns == ["doc_id", "text", "runs"]
    found = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in got.collect()}
    assert found == {
        0: ("go now stop", [(0, 18, 2)]),
        1: ("a a a a a", []),
        2: ("a", [(0, 6, 1)]),
        3: (None, []),
        4: ("", []),
        5: ("", []),
        6: (f"{long} x y z", [(30_000, 6000, 3)]),
        7: ("b\u00a0b", [(0, 6, 1)]),
    }
    assert collapse_runs(got.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 300, 10**7, 1 << 40, 1 << 62])
def test_packed_products_are_exact(most):
    random = np.random.default_rng(1)
    anchors, candidates = random.integers(-most, most + 1, (4, 9)), random.integers(-most, most + 1, (70, 9))
    exact = anchors.astype(object) @ candidates.T.astype(object)
    assert (packed_products(anchors, candidates) == np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)).all()


def test_hard_negatives_equal_a_plain_search(spark):
    random = np.random.default_rng(2)
    rows = [(i, [float(v) for v in random.normal(0.3, 0.4, 6)], int(random.integers(0, 3))) for i in range(300)]
    rows += [(i, rows[20][1], rows[20][2] + i % 2) for i in range(300, 340)]  # ties
    odd = [(400, None, 1), (410, [], 1), (420, [1.0] * 6, None), (430, [float("nan")] * 6, 1), (440, [None] * 6, 1), (450, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("x", F.lit("other")).repartition(4)
    got = sorted(tuple(r) for r in embedding_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    expected = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            hard = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected += [(ids[at], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(hard, 1)]
    assert len(expected) > 100 and got == sorted(expected)
    assert embedding_negatives(frame.limit(0), F.lit(True)).count() == 0
