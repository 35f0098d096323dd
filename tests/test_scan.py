"""Ordered scans give the same answer however many partitions a segment covers."""

import pytest
from pyspark.sql import functions as F

from stockyard.operators import features
from stockyard.operators.scan import fill_forward, global_positions, moving_frames, numbered_rows, running_sum, sort_rows


@pytest.fixture(scope="module")
def history(spark, sf001):
    return spark.read.parquet(f"{sf001}/bar_history.parquet")


def test_fill_and_sum_on_made_up_rows(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 2.0, None, None, 5.0, None])] + [("b", 0, None), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "seg string, pos long, v double")
    filled = fill_forward(sort_rows(df, ["seg"], ["pos"], partitions=5), ["v"])
    assert filled.frame.where("seg = 'a'").select("_part").distinct().count() > 1
    summed = running_sum(filled.with_frame(filled.frame.withColumn("x", F.lit(1.0))), "x", "n")
    got = {(r.seg, r.pos): (r.v_filled, r.v_prev, r.n) for r in summed.frame.collect()}
    assert got[("a", 0)] == (None, None, 1.0)
    assert got[("a", 2)] == (2.0, 2.0, 3.0)
    assert got[("a", 3)] == (2.0, 2.0, 4.0)
    assert got[("a", 5)] == (5.0, 5.0, 6.0)
    assert got[("b", 0)] == (None, None, 1.0)
    assert got[("b", 1)] == (1.0, None, 2.0)


def test_numbered_rows_fill_across_stretches_without_a_sort(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 2.0, None, None, 5.0, None], 1)] + [("b", 2, 7.0), ("b", 6, None)]
    df = spark.createDataFrame(rows, "seg string, pos long, v double").coalesce(1)
    numbered = numbered_rows(df, ["seg"], "pos", partitions=3)
    assert numbered.frame.select("_part").distinct().count() > 2
    assert [(r.seg, r.pos) for r in numbered.frame.collect()] == [r[:2] for r in rows]
    got = {(r.seg, r.pos): (r.v_filled, r.v_prev) for r in fill_forward(numbered, ["v"]).rows().collect()}
    assert got == {
        ("a", 1): (None, None), ("a", 2): (2.0, None), ("a", 3): (2.0, 2.0), ("a", 4): (2.0, 2.0),
        ("a", 5): (5.0, 2.0), ("a", 6): (5.0, 5.0), ("b", 2): (7.0, None), ("b", 6): (7.0, 7.0),
    }


def test_moving_frames_borrow_the_rows_before(spark):
    df = spark.range(0, 500).select((F.col("id") % 50 == 0).alias("seg"), F.col("id").alias("pos"))
    rows, window, own = moving_frames(sort_rows(df, ["seg"], ["pos"], partitions=9), rows_before=3, frame_rows=7)
    got = rows.withColumn("last", F.collect_list("pos").over(window.rowsBetween(-3, 0))).where(own).collect()
    assert len(got) == 500
    for seg in (True, False):
        places = [i for i in range(500) if (i % 50 == 0) == seg]
        assert {r.pos: r["last"] for r in got if r.seg == seg} == {p: places[max(0, i - 3) : i + 1] for i, p in enumerate(places)}


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    out = global_positions(df, ["k"], "position").collect()
    assert [r.position for r in out] == list(range(1, 5001))
    assert [r.k for r in out] == list(range(5000))
