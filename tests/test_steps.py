"""Steps that change stored tables or stop a job."""

import datetime as dt

import pytest
from stockyard.operators import landing

LINES = "line_id BIGINT, source_file STRING, line_no INT, line STRING"
BARS = "id BIGINT, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, file_name STRING"


def _raw(spark, days):
    # Made-up bars, one for each day.
    rows = [(i, dt.date.fromisoformat(d), 1.0, 2.0, 0.5, 1.5, 1.5, 100 + i, "AAA") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, BARS)


def test_a_missing_column_stops_the_job_by_name(spark):
    lines = spark.createDataFrame([(1, "incoming/d/stock_data_2001.csv", 1, "date,open,high,low,close,volume,stock_symbol")], LINES)
    with pytest.raises(landing.MissingColumnError, match="adj_close"):
        landing.raise_for_missing(landing.header_checks(lines))
