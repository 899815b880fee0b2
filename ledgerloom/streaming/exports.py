"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.activity import normalize_records, union_batches
from ledgerloom.operators.export_lines import (
    is_jsonl_file,
    is_part_file,
    is_record,
    read_lines,
    rejected_lines,
)
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    AVAILABLE_NOW,
    StreamSettings,
    start_foreach_batch,
)
from ledgerloom.workspace import checkpoint_eagerly

_LINE_SCHEMA = (
    "run_id BIGINT, file_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
)
_COUNT_SCHEMA = """
    run_id BIGINT, n_files BIGINT, n_records BIGINT, n_rejected BIGINT, newest_epoch_s BIGINT,
    last_written_at TIMESTAMP
"""


def records_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/records", f"{_LINE_SCHEMA}, epoch_s BIGINT")


def quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/rejected_lines", f"{_LINE_SCHEMA}, line_status STRING"
    )


def counts_table(spark: SparkSession, output: str) -> StoredTable:
    path = f"{output}/run_counts"
    return StoredTable(spark, path, _COUNT_SCHEMA, ["run_id"], sharded_layout("run_id"))


def load_exports(
    files: DataFrame, output: str, settings: StreamSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each JSON Lines file's records, quarantine invalid lines and update per-run counts.

    Files are selected by their own name alone, because a directory's full contents are unknown
    while files are still arriving.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        spark = batch_df.sparkSession
        lines = checkpoint_eagerly(read_lines(batch_df, ["time_stamp"]))
        records = normalize_records(lines.where(is_record()))
        records_table(spark, output).append(records, batch)
        quarantine_table(spark, output).append(rejected_lines(lines), batch)

        increment = F.lit(1)
        counts = counts_table(spark, output)
        partial_counts = union_batches(
            counts.read_keys(batch_df),
            batch_df.select("run_id", increment, "written_at").toDF(
                "run_id", "n_files", "last_written_at"
            ),
            records.select("run_id", increment, "epoch_s").toDF(
                "run_id", "n_records", "newest_epoch_s"
            ),
            rejected_lines(lines).select("run_id", increment.alias("n_rejected")),
        )
        count_cols = ["n_files", "n_records", "n_rejected"]
        totals = partial_counts.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(
                F.max(name).alias(name)
                for name in ("newest_epoch_s", "last_written_at")
            ),
        )
        counts.upsert(totals.fillna(0, count_cols), batch)

    return start_foreach_batch(
        files.where(is_part_file() | is_jsonl_file()), process_batch, output, settings
    )
