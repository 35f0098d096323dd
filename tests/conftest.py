import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stockyard.schemas import BAR_HISTORY, LANDING_LINES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("stockyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockyard-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def opposite_infinities(spark, tmp_path):
    """Made-up tables: AB has opposite infinities in one year, so its mean open and its summed return are NaN."""
    lines = ["date,open,high,low,close,adj_close,volume,stock_symbol", "2020-01-02,inf,3,1,2,2,10,AB", "2020-01-03,-inf,3,1,2,2,10,AB", "2020-01-02,2,3,1,2,2,10,CD"]
    landed = [(i, "incoming/stock_data_2020.csv", i, line) for i, line in enumerate(lines, 1)]
    bars = [(10 * y + d, dt.date(2000 + y, 1, 2 + d), 1.0 + y, 3.0 + y, 1.0, 2.0 + y + d, 2.0 + y + d, 10 + d, "AB") for y in range(6) for d in range(2)]
    spark.createDataFrame(landed, LANDING_LINES).write.parquet(str(tmp_path / "landing_lines.parquet"))
    spark.createDataFrame(bars, BAR_HISTORY).write.parquet(str(tmp_path / "bar_history.parquet"))
    return str(tmp_path)
