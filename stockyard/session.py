"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job may rely on.  The caller owns the session; these are only
# applied by `ensure_settings` when the caller has not chosen a value.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per symbol and year) lives in RocksDB on local disk
    # rather than on the executor heap; it is checkpointed like any state.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def ensure_settings(spark: SparkSession) -> None:
    """Apply RECOMMENDED settings that the session was not launched with.

    Most of these keys have built-in defaults, so the launch configuration,
    not the runtime value, tells whether the caller chose one.
    """
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not launched.contains(key):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Jobs write intermediate tables, stream checkpoints and models below it,
    so that every executor can read them after a task is retried elsewhere.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/stockyard/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one of the parquet tables of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))
