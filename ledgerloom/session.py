"""Spark session settings. They affect only performance, not job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import ledgerloom

ROWS_PER_SLICE_SETTING = "spark.ledgerloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    IN_FILTER_THRESHOLD_SETTING: "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for each local file it creates or renames.
# These settings avoid most of that overhead for streaming queries in local mode.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a group should be split across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_file_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def register_helpers_by_value() -> None:
    """Pickle the Python helpers by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(ledgerloom)
