"""Jobs that change several stored tables at once, and checks across tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockyard.operators import features, landing
from stockyard.plans import  restate
from tests.oracle import assert_same, duck, reference_sql
LINES = "line_id BIGINT, source_file STRING, line_no INT, line STRING"
HEADER = "date,open,high,low,close,adj_close,volume,stock_symbol"


def _landed(spark, path, texts, header=HEADER):
    return spark.createDataFrame([(i, path, i + 1, t) for i, t in enumerate([header, *texts])], LINES)


def test_a_symbol_over_several_partitions_keeps_its_moving_averages(spark, sf001):
    history = spark.read.parquet(f"{sf001}/bar_history.parquet")
    got = features.moving_averages(history, partitions=23, frame_rows=250)
    assert_same(got, duck(reference_sql("moving_averages"), sf001), ["stock_symbol", "date"])


def test_an_infinite_close_affects_only_its_own_days(spark):
    # Made-up closes 1, 2, ... of 12 days, the fourth infinite and the fifth missing.
    rows = [("A", dt.date(2001, 1, 1 + i), i, [float(i + 1), math.inf, None][(i == 3) + 2 * (i == 4)]) for i in range(12)]
    bars = spark.createDataFrame(rows, "stock_symbol STRING, date DATE, row_id BIGINT, close DOUBLE")
    got = features.moving_averages(bars, spans=(2,), partitions=4, frame_rows=2).orderBy("date").collect()
    assert [r.ma_2 for r in got] == [None, 1.5, 2.5, math.inf, math.inf, 6.5, 7.5, 8.5, 9.5, 10.5, 11.5]


def test_restating_the_same_files_again_changes_nothing(spark, tmp_path):
    # Made-up bars: one repeated day, one untouched symbol, one untouched year.
    rows = [(1, "A", "2001-01-02", 1.0), (2, "A", "2001-01-02", 2.0), (3, "A", "2001-01-03", 4.0), (4, "B", "2001-01-02", 5.0), (5, "A", "2002-01-02", 6.0)]
    bars = spark.createDataFrame(rows, "row_id BIGINT, stock_symbol STRING, date STRING, close DOUBLE")
    bars = bars.withColumns({"date": F.col("date").cast("date"), **{c: F.lit(1.0) for c in ("open", "high", "low", "adj_close")}, "volume": F.lit(9).cast("long")})
    folder = str(tmp_path)
    restate.start_store(spark, bars, folder)
    lines = _landed(spark, "incoming/d/x.csv", [f"{d},1,1,1,{c},1,9,A" for d, c in (("2001-01-02", 3), ("2001-01-02", 8), ("2001-01-04", 2))])

    def state():
        history = sorted((r.stock_symbol, str(r.date), r.close, r.row_id) for r in restate.stored_history(spark, folder).collect())
        insights = sorted((r.stock_symbol, r.year, float(r.annual_avg_price)) for r in restate.stored_insights(spark, folder).collect())
        return history, insights, spark.read.parquet(f"{folder}/_commits").count()

    got = restate.restate(spark, landing.clean_yearly_files(lines), folder).first()
    assert tuple(got) == ("A", 2001, 1, 1, pytest.approx(7 / 3), pytest.approx(14 / 3), 3.0, -0.75)
    history, insights, commits = state()
    assert [h[:3] for h in history] == [("A", "2001-01-02", 8.0), ("A", "2001-01-03", 4.0), ("A", "2001-01-04", 2.0), ("A", "2002-01-02", 6.0), ("B", "2001-01-02", 5.0)]
    assert insights == [("A", 2001, 4.6667), ("A", 2002, 6.0), ("B", 2001, 5.0)]
    again = restate.restate(spark, landing.clean_yearly_files(lines), folder).first()
    assert (again.replaced_bars, again.added_bars) == (2, 0)
    assert state() == (history, insights, commits)
