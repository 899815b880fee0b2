"""Queries that track deployments and mints from submission logs to receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import minting, node_replies, receipts, sends
from ledgerloom.plans import tokens
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.workspace import checkpoint_eagerly, new_temp_path


def triage_send_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each submission log and extract its hash, address or revert reason."""
    classified = sends.classify_submissions(read_table(spark, folder, "submissions"))
    return classified.select(
        "submission_id", "label", "tx_hash", "log_address", "reason"
    )


def decode_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each receipt poll into typed status, block, gas and created contract columns."""
    decoded = receipts.decode(read_table(spark, folder, "receipts"))
    return decoded.drop("seen_at", "transfers", "logged_token_id")


def extract_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract Transfer events from all receipts, with sender, receiver and token ID."""
    return receipts.extract_transfer_events(
        receipts.decode(read_table(spark, folder, "receipts"))
    )


def decode_rpc_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each RPC response and parse its block number, supply, balance or code flag."""
    decoded = node_replies.decode(read_table(spark, folder, "rpc_replies"))
    return decoded.drop("called_at", "address")


def probed_address_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest code status, supply and balance the node reported for each address."""
    return node_replies.get_latest_address_state(
        read_table(spark, folder, "rpc_replies")
    )


def confirm_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each sent transaction's outcome from the first receipt within its timeout."""
    resolved = sends.resolve_submissions(
        *read_tables(spark, folder, "submissions", "receipts")
    )
    sent = resolved.where(F.col("label") == "sent")
    return sent.select("submission_id", "tx_hash", "outcome", "poll_id", "latency_ms")


def confirm_deployments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's contract (reused, or deployed and verified) or the reason it has none."""
    inputs = read_tables(
        spark, folder, "runs", "submissions", "receipts", "rpc_replies"
    )
    return tokens.record_deployments(*inputs, new_temp_path(spark, "deploy"))


def prepare_mint_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's contract and token URI for the signer, with errors and warnings."""
    table_names = ("runs", "upload_replies", "submissions", "receipts", "rpc_replies")
    inputs = read_tables(spark, folder, *table_names)
    return tokens.prepare_mints(*inputs, new_temp_path(spark, "requests")).drop(
        "recipient"
    )


def reconcile_mints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and resulting token ID of each mint."""
    inputs = read_tables(spark, folder, "submissions", "receipts")
    return tokens.record_mints(*inputs, new_temp_path(spark, "mints"))


def mint_result_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build operator-facing explorer and gateway links for each successful mint."""
    results = minting.resolve_mints(
        *read_tables(spark, folder, "submissions", "receipts")
    )
    return minting.build_result_links(
        results, *read_tables(spark, folder, "runs", "chains")
    )


def contract_reuse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each contract was reused instead of deployed, and its gas usage."""
    table_names = ("runs", "submissions", "receipts", "rpc_replies")
    runs, submissions, polls, rpc_replies = read_tables(spark, folder, *table_names)
    resolved = checkpoint_eagerly(
        sends.resolve_submissions(
            submissions, polls, details=minting.ALL_DETAIL_COLUMNS
        )
    )
    deployments = minting.resolve_deployments(runs, resolved, rpc_replies)
    return minting.summarize_contract_usage(
        deployments, minting.build_mint_results(resolved)
    )


def send_cost_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily outcomes, confirmation latency and fees for deployments and mints."""
    return sends.compute_daily_costs(
        *read_tables(spark, folder, "submissions", "receipts")
    )


def node_latest_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node's daily latest block and availability; the last row is its current state."""
    return node_replies.compute_daily_chain_head(
        read_table(spark, folder, "rpc_replies")
    )
