"""Track sent transactions past their receipt timeout and correct their outcomes.

A receipt can arrive late, precede its submission, or change after a chain reorganisation, so this
job has no timers and never expires state. All submissions and receipts are stored in a journal
sharded by transaction hash. Each micro-batch recomputes outcomes only for the hashes it contains,
so its cost scales with their event history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.send_events import (
    EVENT_SCHEMA,
    build_send_events,
    resolve_final_outcomes,
)
from ledgerloom.operators.sends import DEFAULT_RECEIPT_TIMEOUTS, ReceiptTimeouts
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    REPLAY_BATCHES,
    AVAILABLE_NOW,
    StreamSettings,
    replay_batches,
    read_landing_stream,
    start_foreach_batch,
)
from ledgerloom.workspace import spooled

SUBMISSION_LAYOUT = sharded_layout("submission_id")

_SEND_SCHEMA = """
    submission_id BIGINT, tx_hash STRING, wait_outcome STRING, final_outcome STRING,
    poll_id BIGINT, block_number BIGINT, is_corrected BOOLEAN
"""
_CORRECTION_SCHEMA = """
    submission_id BIGINT, tx_hash STRING, batch STRING, field STRING, old_value STRING,
    new_value STRING
"""


def sends_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of current outcomes for each sent transaction."""
    return StoredTable(
        spark, f"{output}/sends", _SEND_SCHEMA, ["submission_id"], SUBMISSION_LAYOUT
    )


def corrections_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the change log, with one row each time a ``batch`` changes an outcome's ``field``."""
    return StoredTable(spark, f"{output}/corrections", _CORRECTION_SCHEMA)


def journal_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the journal of all send events. Redelivered events may appear as duplicates."""
    schema = f"{EVENT_SCHEMA}, block_number BIGINT"
    layout = sharded_layout("tx_hash", sort_by=["id"])
    return StoredTable(spark, f"{output}/journal", schema, layout=layout)


def read_send_events(
    spark: SparkSession, landing: str, waits: ReceiptTimeouts
) -> DataFrame:
    """Stream send events from the ``submissions`` and ``receipts`` directories in ``landing``."""
    streams = (
        read_landing_stream(spark, f"{landing}/{name}", name)
        for name in ("submissions", "receipts")
    )
    return build_send_events(*streams, waits)


def correct_live(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: StreamSettings = AVAILABLE_NOW,
    waits: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> StreamingQuery:
    """Maintain ``sends`` and append to ``corrections`` whenever a stored outcome changes."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        journal = journal_table(batch_df.sparkSession, output)
        journal.append(batch_df, batch)
        event_history = spooled(journal.read_keys(journal.read_batch(batch)).distinct())
        resolved_df = spooled(resolve_final_outcomes(event_history))
        sends = sends_table(batch_df.sparkSession, output)
        tracked_cols = ("wait_outcome", "final_outcome")
        upsert_with_corrections(
            sends,
            sends.read_keys(resolved_df),
            resolved_df,
            tracked_cols,
            output,
            batch,
        )

    return start_foreach_batch(
        read_send_events(spark, landing, waits), process_batch, output, settings
    )


def upsert_with_corrections(
    table: StoredTable,
    existing_df: DataFrame,
    updates_df: DataFrame,
    tracked_cols: Sequence[str],
    output: str,
    batch: str,
) -> None:
    """Upsert new or changed rows from ``updates_df`` and log changes to ``tracked_cols``.

    The change log is written first, so a batch retried after a restart either still sees the old
    rows or has already written both tables.
    """
    row_struct = F.struct(*table.schema.names)
    old_df = existing_df.select("submission_id", row_struct.alias("old"))
    joined_df = updates_df.select("submission_id", row_struct.alias("new")).join(
        old_df, "submission_id", "left"
    )
    changed_df = spooled(joined_df.where(~F.col("new").eqNullSafe(F.col("old"))))

    def build_value_columns(name: str) -> list[Column]:
        return [
            F.col(version)[name].cast("string").alias(f"{version}_value")
            for version in ("old", "new")
        ]

    fields = F.array(
        *(
            F.struct(F.lit(name).alias("field"), *build_value_columns(name))
            for name in tracked_cols
        )
    )
    corrections = (
        changed_df.where(F.isnotnull("old"))
        .select(
            "submission_id",
            "new.tx_hash",
            F.lit(batch).alias("batch"),
            F.inline(fields),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
    if not corrections.isEmpty():
        corrections_table(table.spark, output).append(corrections, batch)
    table.upsert(changed_df.select("new.*"), batch)


def backfill_corrections(
    submissions: DataFrame,
    polls: DataFrame,
    output: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill ``correct_live`` from stored tables, batched evenly by ID hash rather than time."""
    spark = submissions.sparkSession
    landing = f"{output}/landing"

    def split_by_hash(df: DataFrame, id_col: str) -> list[DataFrame]:
        bucket = F.pmod(F.xxhash64(id_col), F.lit(n_batches))
        return [df.where(bucket == index) for index in range(n_batches)]

    batches = {
        "submissions": split_by_hash(submissions, "submission_id"),
        "receipts": split_by_hash(polls, "poll_id"),
    }
    replay_batches(batches, landing, lambda: correct_live(spark, landing, output))
    return sends_table(spark, output).read()
