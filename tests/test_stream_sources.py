"""The topic table as one file or many, null keys in merges, and a holdout without scored rows."""

import os
from stockyard.streaming import merge


def test_replaced_rows_match_on_null_keys(spark):
    schema = "stock_symbol string, year int, value int"
    stored = spark.createDataFrame([(None, 2001, 1), ("A", 2001, 2)], schema)
    batch = spark.createDataFrame([(None, 2001, 3)], schema)
    rows = merge.replace_keys(["stock_symbol", "year"])(stored, batch).collect()
    assert sorted(r.value for r in rows) == [2, 3]
