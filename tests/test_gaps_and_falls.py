"""Missing trading days, falls from a peak and differing spellings, on small tables made up for the tests."""

from datetime import date, timedelta

import pytest

from stockyard.operators import features
from tests.oracle import assert_same, duck, reference_sql

DAY = date(2020, 1, 1)


def _day(n):
    return DAY + timedelta(days=n)


def test_falls_over_many_partitions(spark, sf001):
    history = spark.read.parquet(f"{sf001}/bar_history.parquet")
    assert_same(features.max_drawdown(history, partitions=61), duck(reference_sql("max_drawdown"), sf001), ["stock_symbol"])


def test_falls(spark):
    prices = {
        "rises": [1.0, 2.0, 2.0],
        "recovers": [4.0, 8.0, 8.0, 4.0, 6.0, 4.0, 8.0, 9.0],
        "stays low": [5.0, float("nan"), 4.0, None, float("inf"), 1.0, 0.0, 3.0],
    }
    rows = [(s, _day(i), p, i) for s, series in prices.items() for i, p in enumerate(series)]
    rows += [("recovers", _day(3), 1.0, -1), ("no price", DAY, None, 0), ("rises", None, 0.1, 9)]
    table = spark.createDataFrame(rows, "stock_symbol string, date date, adj_close double, row_id long")
    got = {r[0]: tuple(r)[1:] for r in features.max_drawdown(table, partitions=5).collect()}
    assert got.pop("stays low") == (pytest.approx(-0.8), _day(0), _day(5), None)
    assert got == {"rises": (0.0, None, None, None), "recovers": (-0.5, _day(2), _day(3), _day(6))}
