"""Parse sent transactions from the sender's console logs and match them to their receipts."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_limbs, limbs_to_digits
from ledgerloom.functions.times import MICROS_PER_SECOND, utc_date
from ledgerloom.operators import receipts
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.grouped import (
    compute_exact_quantiles,
    running_min,
    with_running_aggregates,
)
from ledgerloom.workspace import checkpoint_eagerly

# Failure labels mapped to their log patterns. Order matters: the first matching entry is used.
DEPLOY_FAILURES = {
    "insufficient_funds": "insufficient funds",
    "nonce_too_low": "nonce too low",
    "gas_too_low": "gas too low|intrinsic gas",
}
MINT_FAILURES = {
    "insufficient_funds": "insufficient funds",
    "execution_reverted": "execution reverted",
    "nonce_too_low": "nonce too low",
}
_TX_HASH_PATTERN = "0x[0-9a-fA-F]{64}"
_LAST_ADDRESS_PATTERN = r"(?s)\A.*(0x[0-9a-fA-F]{40})(?![0-9a-fA-F])"
_REVERT_REASON_PATTERN = r'execution reverted: ([^"\n]*)'

OUTCOMES = ("confirmed", "reverted", "inferred", "pending")
LATENCY_QUANTILES = {
    "median_latency_ms": Fraction(1, 2),
    "p95_latency_ms": Fraction(19, 20),
}


@dataclass(frozen=True)
class ReceiptTimeouts:
    """Receipt timeouts in seconds, by kind of send."""

    deploy: int = 60
    mint: int = 180

    @property
    def longest(self) -> int:
        return max(self.deploy, self.mint)

    def micros(self) -> Column:
        """Return each submission's timeout in microseconds."""
        seconds = F.when(is_deploy(), self.deploy).otherwise(self.mint)
        return seconds.cast("bigint") * MICROS_PER_SECOND


DEFAULT_RECEIPT_TIMEOUTS = ReceiptTimeouts()


def is_deploy() -> Column:
    """Return whether a submission is a deployment. All other submissions are mints."""
    return F.col("send_kind") == "deploy"


def outcome_without_receipt() -> Column:
    """Return 'inferred' for a mint whose contract's supply grew while waiting, else 'pending'."""
    supply_increased = F.col("supply_after") > F.coalesce("supply_before", F.lit(0))
    return F.when(~is_deploy() & supply_increased, "inferred").otherwise("pending")


def classify_submissions(submissions: DataFrame) -> DataFrame:
    """Replace ``send_log`` with a ``label`` and the hash, address or revert reason parsed from it.

    A submission is 'sent' if its log matches no known failure and contains a transaction hash.
    """
    log, label = F.col("send_log"), F.col("label")

    def match_failure(patterns: dict[str, str]) -> Column:
        return F.coalesce(
            *(F.when(log.rlike(f"(?i){p}"), name) for name, p in patterns.items())
        )

    def extract_first(pattern: str) -> Column:
        return F.get(F.regexp_extract_all(log, F.lit(pattern), 1), 0)

    failure_label = F.when(is_deploy(), match_failure(DEPLOY_FAILURES)).otherwise(
        match_failure(MINT_FAILURES)
    )
    label_expr = F.coalesce(
        failure_label, F.when(log.rlike(_TX_HASH_PATTERN), "sent").otherwise("no_hash")
    )
    is_sent = label == "sent"
    details = {
        "tx_hash": F.when(is_sent, F.lower(F.regexp_extract(log, _TX_HASH_PATTERN, 0))),
        "log_address": F.when(
            is_sent & is_deploy(), F.lower(extract_first(_LAST_ADDRESS_PATTERN))
        ),
        "reason": F.when(
            label == "execution_reverted", extract_first(_REVERT_REASON_PATTERN)
        ),
    }
    return (
        submissions.withColumn("label", label_expr)
        .withColumns(details)
        .drop("send_log")
    )


def resolve_submissions(
    submissions: DataFrame,
    polls: DataFrame,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
    details: tuple[str, ...] = (),
) -> DataFrame:
    """Classify each submission and set its ``outcome`` from the first receipt within its timeout.

    ``details`` lists additional columns to include from the matched receipt.
    """
    sends = classify_submissions(submissions).withColumn("moment", F.col("sent_at"))
    events = union_batches(sends, build_receipt_events(receipts.decode(polls), details))
    resolved = resolve_outcomes(checkpoint_eagerly(events), timeouts)
    return resolved.withColumns(
        {name: F.col("receipt")[name] for name in details}
    ).drop("receipt")


def build_receipt_events(
    decoded_polls: DataFrame, details: tuple[str, ...] = ()
) -> DataFrame:
    """Build receipt events to union with submissions for ``resolve_outcomes``.

    ``moment`` holds the event time.
    """
    receipt = F.struct("seen_at", "poll_id", "succeeded", *details).alias("receipt")
    receipt_polls = decoded_polls.where("is_receipt")
    return receipt_polls.select("tx_hash", F.col("seen_at").alias("moment"), receipt)


def resolve_outcomes(events: DataFrame, timeouts: ReceiptTimeouts) -> DataFrame:
    """Return submission events with ``receipt``, ``outcome``, ``poll_id`` and ``latency_ms``.

    Many submissions and polls may share a hash, so the two are not joined. Instead, each hash's
    events are scanned latest first to find the earliest receipt at or after each submission.

    A failed send keeps its label. Without a receipt, a mint whose contract's supply increased is
    'inferred'. This is a heuristic, because another minter may have changed the supply.
    """
    is_send = F.isnotnull("submission_id")
    latest_first = [
        F.bitwise_not(F.unix_micros("moment")),
        is_send.cast("bigint"),
        F.coalesce("submission_id", "receipt.poll_id"),
    ]
    latency_us = F.unix_micros("next.seen_at") - F.unix_micros("sent_at")
    within_timeout = latency_us <= timeouts.micros()
    outcome = (
        F.when(F.col("label") != "sent", F.col("label"))
        .when(F.col("receipt.succeeded"), "confirmed")
        .when(F.isnotnull("receipt"), "reverted")
        .otherwise(outcome_without_receipt())
    )
    outcome_cols = {
        "outcome": outcome,
        "poll_id": F.col("receipt.poll_id"),
        "latency_ms": F.when(within_timeout, F.floor(latency_us / 1000)),
    }
    return (
        with_running_aggregates(
            events, ["tx_hash"], latest_first, {"next": running_min("receipt")}
        )
        .where(is_send)
        .withColumn("receipt", F.when(within_timeout, F.col("next")))
        .withColumns(outcome_cols)
        .drop("moment", "next")
    )


def compute_daily_costs(
    submissions: DataFrame,
    polls: DataFrame,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> DataFrame:
    """Compute outcome counts, exact confirmation latencies and exact fees per UTC date and kind."""
    group_cols = ["send_date", "send_kind"]
    outcome = F.col("outcome")
    fee = F.col("gas_used").cast("decimal(19,0)") * F.col("gas_price").cast(
        "decimal(19,0)"
    )
    resolved = checkpoint_eagerly(
        resolve_submissions(submissions, polls, timeouts, ("gas_used", "gas_price"))
        .withColumns(
            {"send_date": utc_date(F.col("sent_at")), "fee": fee.cast("string")}
        )
        .select(*group_cols, "outcome", "poll_id", "latency_ms", "fee")
    )
    # Group by poll_id first so that submissions sharing a receipt count its fee only once.
    count_cols = ["n_submissions", "n_unsent", *(f"n_{name}" for name in OUTCOMES)]
    totals = (
        resolved.groupBy(*group_cols, "poll_id", "fee")
        .agg(
            F.count("*").alias("n_submissions"),
            F.count_if(~outcome.isin(*OUTCOMES)).alias("n_unsent"),
            *(F.count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            sum_limbs(F.col("fee")).alias("fees"),
        )
    )
    latency_counts = (
        resolved.where(outcome == "confirmed")
        .groupBy(*group_cols, "latency_ms")
        .count()
    )
    quantiles = compute_exact_quantiles(
        latency_counts, group_cols, "latency_ms", "count", LATENCY_QUANTILES
    )
    return totals.join(quantiles, group_cols, "left").select(
        *group_cols,
        *count_cols,
        *LATENCY_QUANTILES,
        limbs_to_digits(F.col("fees")).alias("fee_wei"),
    )
