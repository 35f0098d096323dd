"""Components, url decisions and top-k search on small tables made up here."""

import numpy as np

from stockyard.llm import topk, urls
from stockyard.llm.components import connected_components


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(60, 90)] + [(100, 100)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 50 for i in (50, *range(60, 90))}


def test_aliases_share_decisions_and_allow_wins(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://www.example.com/en/a?x=1", None),
        (2, "https://m.example.com/en/a", ""),
        (3, "http://plain.org/x", canonical.format("http://bad.net/es/x")),
        (4, "http://other.org/x", canonical.format("http://plain.org/x.html")),
        (5, "http://twice.org/", canonical.format("http://bad.net/es/y")),
        (6, "http://twice.org", canonical.format("https://good.com/y")),
        (7, None, None),
        (8, "no address", None),
        (9, "http://EXAMPLE.net/fr/z#top", None),
        (10, "http://alone.org/fr/", '<meta http-equiv="refresh" content="0; url=/moved">'),
    ]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/a", "example.com/en/", "block"),
        3: ("plain.org", "/x", None, "block"),
        4: ("other.org", "/x", None, "block"),
        5: ("twice.org", "/", None, "allow"),
        6: ("twice.org", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("example.net", "/fr/z", "net/fr/", "block"),
        10: ("alone.org", "/fr/", None, "allow"),
    }
    assert urls.judge_pages(pages.limit(0)).count() == 0


def test_relative_targets_and_queries(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content={}>'
    rows = [
        (1, "http://a.org/x/old", canonical.format("new.html")),
        (2, "http://a.org/x/new", refresh.format("\"0; url='http://bad.net/es/n'\"")),
        (3, "http://b.org/x/y/old", canonical.format("../z?id=1&amp;k=2")),
        (4, "http://b.org/x/z?id=1&k=2&utm_source=mail", refresh.format("'0; URL=http://bad.net/es/z'")),
        (5, "http://b.org/x/z?id=2&k=2", None),
        (6, "http://c.org/t?id=1", canonical.format("http://bad.net/es/t")),
        (7, "http://c.org/t?id=2", canonical.format("mailto:someone")),
        (8, "http://c.org/t?gclid=5&id=1#top", refresh.format('"30"')),
        (9, "http://d.org", canonical.format("/go?to=http://bad.net/es/z")),
        (10, "http://d.org/e", refresh.format("0;url=../../../f/./g/..")),
        (11, "http://d.org/f", refresh.format("'0; url=\"//bad.net/es/f\"'")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    blocked = {r.page_id for r in urls.judge_pages(pages).collect() if r.verdict == "block"}
    assert blocked == {1, 2, 3, 4, 6, 8, 10, 11}


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(1)
    x = np.round(random.normal(size=(400, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [])]
    vectors = topk.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(256 * x).astype(int)
    expected = set()
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, topk.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect())) == expected
    assert topk.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
