"""Represent sends and receipts in one narrow schema that streams can buffer and store cheaply.

An *event* has a ``tx_hash`` and an ``id`` (its submission or poll ID), and is valid from ``at_us``
to ``until_us``, in epoch microseconds. For a receipt, ``outcome`` is the outcome it assigns to a
matching send. For a send, it is the fallback outcome if no receipt arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import receipts
from ledgerloom.operators.grouped import lookup, running_min, with_running_aggregates
from ledgerloom.operators.sends import (
    ReceiptTimeouts,
    outcome_without_receipt,
    classify_submissions,
)

EVENT_SCHEMA = "tx_hash STRING, is_send BOOLEAN, at_us BIGINT, id BIGINT, until_us BIGINT, outcome STRING"


def build_send_events(
    submissions: DataFrame, polls: DataFrame, timeouts: ReceiptTimeouts
) -> DataFrame:
    """Build events from sent submissions and polled receipts, with each receipt's block number."""
    sent_at = F.unix_micros("sent_at")
    seen_at = F.unix_micros("seen_at")
    sends = classify_submissions(submissions).where(F.col("label") == "sent")
    receipt_polls = receipts.decode_polls(polls).where("is_receipt")
    outcome = F.when(F.col("succeeded"), "confirmed").otherwise("reverted")
    timeout_cols = (sent_at + timeouts.micros(), outcome_without_receipt(), F.lit(None))
    events = sends.select(
        "tx_hash", F.lit(True), sent_at, "submission_id", *timeout_cols
    ).union(
        receipt_polls.select(
            "tx_hash",
            F.lit(False),
            seen_at,
            "poll_id",
            seen_at,
            outcome,
            "block_number",
        )
    )
    return events.toDF(
        "tx_hash", "is_send", "at_us", "id", "until_us", "outcome", "block_number"
    )


def resolve_wait_outcomes(events: DataFrame) -> DataFrame:
    """Resolve each send's outcome from the earliest receipt within its timeout.

    ``events`` must be deduplicated. Many sends and receipts may share a hash, so a running
    aggregate over each hash's events is used instead of a many-to-many join.
    """
    receipt = F.when(~F.col("is_send"), F.struct("at_us", "id", "outcome"))
    latest_first = [F.bitwise_not("at_us"), F.col("is_send").cast("bigint"), "id"]
    return (
        with_running_aggregates(
            events, ["tx_hash"], latest_first, {"next": running_min(receipt)}
        )
        .where("is_send")
        .withColumn(
            "receipt", F.when(F.col("next.at_us") <= F.col("until_us"), F.col("next"))
        )
        .select(
            F.col("id").alias("submission_id"),
            "tx_hash",
            F.coalesce("receipt.outcome", "outcome").alias("outcome"),
            F.col("receipt.id").alias("poll_id"),
            (F.col("receipt.at_us") - F.col("at_us")).alias("latency_us"),
        )
    )


def resolve_final_outcomes(events: DataFrame) -> DataFrame:
    """Return each send's outcome within its timeout and per its hash's latest receipt, if any."""
    latest_receipts = (
        events.where(~F.col("is_send"))
        .groupBy("tx_hash")
        .agg(F.max(F.struct("at_us", "id", "outcome", "block_number")).alias("last"))
    )
    final_outcome = F.coalesce("last.outcome", "outcome")
    return lookup(resolve_wait_outcomes(events), latest_receipts, ["tx_hash"]).select(
        "submission_id",
        "tx_hash",
        F.col("outcome").alias("wait_outcome"),
        final_outcome.alias("final_outcome"),
        F.col("last.id").alias("poll_id"),
        "last.block_number",
        (final_outcome != F.col("outcome")).alias("is_corrected"),
    )
