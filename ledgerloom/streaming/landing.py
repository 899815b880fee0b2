"""Parquet landing directories and shared utilities for streaming jobs."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import temporary_settings
from ledgerloom.sources.filesystem import count_input_files
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.workspace import checkpoint_eagerly, new_temp_path, releasing_spools

BatchHandler = Callable[[DataFrame, str], None]

REPLAY_BATCHES = 3
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Streaming job settings. State partitioning cannot change after the job first starts.

    Attributes:
        every: Trigger interval, such as '30 seconds'. If unset, the job processes all available
            data and stops.
        state_partitions: Number of state partitions. Defaults to the session's shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}

    def session_settings(self) -> dict[str, str]:
        """Return the state store config. Always uses RocksDB so state can exceed the heap size."""
        if not self.state_partitions:
            return _STATE_STORE_CONF
        return _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": str(self.state_partitions)
        }


AVAILABLE_NOW = StreamSettings()


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(
    df: DataFrame, landing_dir: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static DataFrame as a stream, to backfill a job in micro-batches of bounded size.

    Rows are written to ``landing_dir`` unchanged, in no particular order.
    """
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", ceil(df.count() / n_batches)).parquet(
        landing_dir
    )
    n_files = count_input_files(spark.read.schema(df.schema).parquet(landing_dir))
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", ceil(n_files / n_batches)).parquet(
        landing_dir
    )


def read_table_as_stream(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream an input table, reading it in place if it has at least ``n_batches`` files."""
    df = read_table(spark, data_dir, table)
    n_files = count_input_files(df)
    if n_files < n_batches:
        return replay(df, new_temp_path(spark, "landing"), n_batches)
    return read_landing_stream(
        spark, table_path(data_dir, table), table, ceil(n_files / n_batches)
    )


def replay_batches(
    batches: Mapping[str, Sequence[DataFrame]],
    landing_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Backfill a job by repeatedly writing one batch per table and running it to completion."""
    for batch_dfs in zip(*batches.values(), strict=True):
        for table, batch_df in zip(batches, batch_dfs, strict=True):
            batch_df.write.mode("append").parquet(f"{landing_dir}/{table}")
        start_query().awaitTermination()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch, checkpointing under ``output``.

    On restart, Spark retries the unfinished batch under the same name. Stored tables skip batch
    names they have already committed, which gives every job exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_spools(batch_df.sparkSession):
            handler(batch_df, f"stream.{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**settings.trigger())
    )
    # The state store has no per-query options; a query copies the session config when it starts.
    with _START_LOCK, temporary_settings(
        stream.sparkSession, settings.session_settings()
    ):
        return writer.start()


def start_stateful_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a stateful stream, materializing each micro-batch first.

    Evaluating a micro-batch updates the state, so it must be evaluated exactly once, regardless of
    how many tables the handler writes or skips.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        changes = checkpoint_eagerly(batch_df)
        if not changes.isEmpty():
            handler(changes, batch_name)

    return start_foreach_batch(stream, process_batch, output, settings, mode)
