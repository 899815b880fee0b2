"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import temporary_settings
from ledgerloom.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "256"}
_ZSTD_OPTIONS = {"compression": "zstd"}
_spool_paths: ContextVar[list[str]] = ContextVar("spools")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_spool_path(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by any enclosing ``releasing_spools`` block."""
    path = new_temp_path(spark, "spool")
    _spool_paths.get([]).append(path)
    return path


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Suits narrow rows that are read repeatedly."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spooled(df: DataFrame, wide: bool = False, dense: bool = False) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_eagerly``, but as temporary Parquet files.

    This enables column pruning and gives the planner accurate size statistics. A checkpoint
    inherits a size estimate instead, which iterative self-joins would inflate without bound.

    Set ``wide`` to use smaller row groups for rows of many kilobytes, since Spark reads thousands
    of rows at a time. Set ``dense`` to use zstd for bulk hex text, which the default codec cannot
    compress.
    """
    spark = df.sparkSession
    path = new_spool_path(spark)
    options = (_SMALL_ROW_GROUP_OPTIONS if wide else {}) | (
        _ZSTD_OPTIONS if dense else {}
    )
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle with ``spooled``, with shuffle cleanup on.

    Spark deletes the shuffle files immediately instead of waiting for garbage collection.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spooled(df)


@contextmanager
def releasing_spools(spark: SparkSession) -> Iterator[None]:
    """Delete the spool files created inside the ``with`` block on exit."""
    created_paths: list[str] = []
    token = _spool_paths.set(created_paths)
    try:
        yield
    finally:
        _spool_paths.reset(token)
        for path in created_paths:
            filesystem.delete(spark, path)
