"""Resolve transaction outcomes from a stream of submissions and a stream of receipt polls.

Each submission is held in keyed state (see ``send_timers``) until a receipt arrives or a third
stream of clock *ticks* passes its timeout. These outcomes are provisional: late events are matched
against the journal of previous events, and an earlier receipt corrects the outcome. The results
therefore converge to those of ``sends.resolve_submissions`` regardless of arrival order.
"""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.batches import compute_batch_boundaries, split_by_time
from ledgerloom.operators.grouped import first_per_key
from ledgerloom.operators.send_events import resolve_wait_outcomes
from ledgerloom.operators.sends import DEFAULT_RECEIPT_TIMEOUTS, ReceiptTimeouts
from ledgerloom.session import temporary_settings
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.corrections import (
    SUBMISSION_LAYOUT,
    journal_table,
    read_send_events,
    upsert_with_corrections,
)
from ledgerloom.streaming.landing import (
    REPLAY_BATCHES,
    AVAILABLE_NOW,
    StreamSettings,
    replay_batches,
    start_stateful_foreach_batch,
)
from ledgerloom.streaming.send_timers import (
    ANSWERED,
    LATE,
    ON_TIME,
    TIMED_OUT,
    track_send_status,
)
from ledgerloom.workspace import spooled

TICK_SCHEMA = "complete_until TIMESTAMP"
END_OF_INPUT = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)
LANDING_DELAY_S = 30

_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_OUTCOME_SCHEMA = """
    submission_id BIGINT, tx_hash STRING, outcome STRING, poll_id BIGINT, latency_us BIGINT
"""


def outcomes_table(spark: SparkSession, output: str) -> StoredTable:
    path = f"{output}/outcomes"
    return StoredTable(
        spark, path, _OUTCOME_SCHEMA, ["submission_id"], SUBMISSION_LAYOUT
    )


def create_wall_clock_ticks(
    spark: SparkSession, delay_s: int = LANDING_DELAY_S
) -> DataFrame:
    """Create ticks that lag the wall clock by ``delay_s``. Later rows only cause corrections."""
    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    tick_time = F.timestamp_add("SECOND", F.lit(-delay_s), "timestamp")
    return rate_stream.select(tick_time.alias("complete_until"))


def start_confirmations_stream(
    landing: str,
    ticks: DataFrame,
    output: str,
    settings: StreamSettings = AVAILABLE_NOW,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> StreamingQuery:
    """Write each sent submission to ``outcomes`` in the first micro-batch that can resolve it.

    Input is read from the ``submissions`` and ``receipts`` directories in ``landing``. An outcome
    is updated only if an earlier receipt arrives, and the change is logged in ``corrections``.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        _write_status_updates(batch_df, batch, output)

    events = read_send_events(ticks.sparkSession, landing, timeouts)
    return start_stateful_foreach_batch(
        track_send_status(events, ticks, timeouts), process_batch, output, settings
    )


def _write_status_updates(updates_df: DataFrame, batch: str, output: str) -> None:
    spark = updates_df.sparkSession
    status = F.col("news")
    journal = journal_table(spark, output)
    outcomes = outcomes_table(spark, output)
    statuses = set(updates_df.agg(F.collect_set(status)).first()[0])
    if statuses & {ON_TIME, LATE}:
        journal.append(updates_df.where(status.isin(ON_TIME, LATE)), batch)
    if statuses == {ON_TIME}:
        return

    candidates = updates_df.where(status.isin(ANSWERED, TIMED_OUT)).withColumnRenamed(
        "id", "submission_id"
    )
    candidates = candidates.select(outcomes.schema.names)
    if LATE in statuses:
        event_history = spooled(
            journal.read_keys(updates_df.where(status == LATE)).distinct()
        )
        candidates = spooled(
            candidates.unionByName(
                resolve_wait_outcomes(event_history).dropna(subset="poll_id")
            )
        )
    existing_df = outcomes.read_keys(candidates)
    receipt_order = [F.asc_nulls_last("latency_us"), "poll_id"]
    resolved_df = first_per_key(
        candidates.unionByName(existing_df), ["submission_id"], receipt_order
    )
    upsert_with_corrections(
        outcomes, existing_df, resolved_df, ("outcome", "poll_id"), output, batch
    )


def backfill_confirmations(
    submissions: DataFrame,
    polls: DataFrame,
    output: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill ``start_confirmations_stream`` from stored tables in chronological batches."""
    spark = submissions.sparkSession
    landing = f"{output}/landing"
    boundaries = compute_batch_boundaries(submissions, "sent_at", n_batches)
    end_times = [
        *(F.timestamp_seconds(F.lit(boundary)) for boundary in boundaries),
        F.lit(END_OF_INPUT),
    ]
    batches = {
        "submissions": split_by_time(submissions, "sent_at", boundaries),
        "receipts": split_by_time(polls, "seen_at", boundaries),
        "ticks": [_create_tick_df(spark, end_time) for end_time in end_times],
    }
    batch_counter = count(1)

    def start_query() -> StreamingQuery:
        """Start the query, enabling no-data micro-batches only for the final tick.

        Timers fire in the batch after their tick, so only the last tick needs an empty batch.
        """
        ticks = spark.readStream.schema(TICK_SCHEMA).parquet(f"{landing}/ticks")
        with temporary_settings(
            spark, {_EMPTY_BATCHES_SETTING: str(next(batch_counter) == len(end_times))}
        ):
            return start_confirmations_stream(landing, ticks, output)

    replay_batches(batches, landing, start_query)
    return outcomes_table(spark, output).read()


def _create_tick_df(spark: SparkSession, tick_time: Column) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(tick_time.alias("complete_until"))
