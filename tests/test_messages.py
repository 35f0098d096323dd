import json

import pytest
from pyspark.sql import functions as F


def test_first_publication_wins_across_batches(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from stockyard.session import new_work_dir
    from stockyard.streaming.consumers import HISTORY_KEY, HISTORY_ORDER, HISTORY_SCHEMA
    from stockyard.streaming.merge import first_by, merge_first_by_year

    path = f"{new_work_dir(spark, 'test-first-wins')}/history"

    def bar(symbol, day, close, ts, offset, partition=0):
        # Made-up bars for the test.
        date = dt.date.fromisoformat(day)
        when = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=ts)
        return (symbol, date, 1.0, 2.0, 0.5, close, close, 100, date.year, partition, offset, when)

    batches = [
        [bar("AAA", "2001-01-02", 1.0, 10, 1), bar("AAA", "2001-01-03", 1.1, 11, 2), bar("BBB", "2002-01-02", 2.0, 12, 3)],
        [bar("AAA", "2001-01-02", 9.0, 20, 4), bar("CCC", "2003-01-02", 3.0, 21, 5)],
        [bar("AAA", "2001-01-02", 9.0, 20, 4), bar("CCC", "2003-01-02", 3.0, 21, 5)],
        [bar("BBB", "2002-01-02", 7.0, 5, 9, partition=1), bar("AAA", "2001-01-04", 1.2, 30, 6)],
    ]
    seen = []
    for rows in batches:
        seen += rows
        merge_first_by_year(spark, spark.createDataFrame(rows, HISTORY_SCHEMA), path, HISTORY_SCHEMA, HISTORY_KEY, HISTORY_ORDER)
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(path)
        expected = first_by(HISTORY_KEY, HISTORY_ORDER)(None, spark.createDataFrame(seen, HISTORY_SCHEMA))
        assert sorted(map(tuple, stored.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    final = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    assert final.count() == 5
    assert final.where((F.col("stock_symbol") == "BBB")).first().close == 7.0
    assert final.where((F.col("stock_symbol") == "AAA") & (F.col("date") == "2001-01-02")).first().close == 1.0
