"""Validate the token registry against submissions, on-chain state and stored content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.content_ids import IPFS_SCHEME, uri_to_cid
from ledgerloom.functions.numbers import digits_to_long
from ledgerloom.functions.text import lower_non_empty, null_if_empty
from ledgerloom.operators import registry
from ledgerloom.operators.grouped import (
    lookup,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.operators.minting import MINTED_OUTCOMES
from ledgerloom.operators.node_replies import extract_supply_readings, with_has_code
from ledgerloom.operators.pins import with_is_stored
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.workspace import checkpoint_eagerly


def token_verdicts(
    requests: DataFrame, mint_log: DataFrame, pins: DataFrame, rpc_replies: DataFrame
) -> DataFrame:
    """Check that each requested contract has code, its token exists and the content is stored.

    ``requests`` has ``run_id``, ``contract`` and optionally ``check_token``, the token ID to check.
    Without an ID, the contract's latest token is checked.
    """
    requested_id = (
        F.col("check_token") if "check_token" in requests.columns else F.lit(None)
    )
    normalized_requests = requests.select(
        "run_id",
        lower_non_empty(F.col("contract")).alias("contract"),
        null_if_empty(requested_id.cast("string")).alias("asked"),
    ).where(F.isnotnull("contract"))
    latest_id = F.col("latest_token_id")
    uri = F.col("token_uri")
    token_id = F.when(F.isnull("asked"), latest_id).otherwise(
        digits_to_long(F.col("asked"))
    )
    verdict = (
        F.when(~F.col("has_code"), "no_code")
        .when(latest_id.isNull(), "no_tokens")
        .when(F.isnull("owner"), "no_such_token")
        .when(uri == "", "no_uri")
        .when(~uri.startswith(IPFS_SCHEME), "not_ipfs")
        .when(~F.col("is_stored"), "content_missing")
        .otherwise("verified")
    )
    return (
        normalized_requests.transform(registry.with_latest_token_id, mint_log)
        .withColumn("token_id", token_id)
        .transform(registry.with_token, mint_log)
        .transform(with_has_code, rpc_replies, F.col("contract"))
        .transform(with_is_stored, pins, uri_to_cid(uri))
        .select(
            "run_id",
            "contract",
            "token_id",
            "owner",
            "token_uri",
            verdict.alias("verdict"),
        )
    )


def verify_token_uris(mint_results: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Compare each successful mint's submitted token URI with the URI in the registry."""
    successful_mints = mint_results.where(
        F.col("outcome").isin(*MINTED_OUTCOMES)
    ).select(
        "submission_id", "contract", "token_id", F.col("token_uri").alias("sent_uri")
    )
    stored_uri = F.col("token_uri")
    verdict = (
        F.when(null_if_empty(stored_uri).isNull(), "unverifiable")
        .when(stored_uri == F.col("sent_uri"), "match")
        .otherwise("mismatch")
    )
    return (
        successful_mints.transform(registry.with_latest_token_id, mint_log)
        .withColumn("token_id", F.coalesce("token_id", "latest_token_id"))
        .transform(registry.with_token, mint_log)
        .withColumns({"stored_uri": stored_uri, "verdict": verdict})
        .select("submission_id", "token_id", "stored_uri", "owner", "verdict")
    )


def find_broken_references(
    mint_log: DataFrame, pins: DataFrame, runs: DataFrame, rpc_replies: DataFrame
) -> DataFrame:
    """Find URIs with missing content and contracts without code, and count the affected tokens."""
    uri = F.col("token_uri")
    mints = registry.normalize_mint_log(mint_log)
    n_tokens = F.count_distinct(F.when(registry.has_owner(), F.col("mint_seq"))).alias(
        "n_tokens"
    )
    missing_content = (
        mints.where(registry.has_owner() & uri.startswith(IPFS_SCHEME))
        .transform(with_is_stored, pins, uri_to_cid(uri))
        .where(~F.col("is_stored"))
        .groupBy("contract", "token_uri")
        .agg(n_tokens)
        .select(F.lit("missing_content").alias("finding"), "contract", uri, "n_tokens")
    )
    missing_code = (
        mints.unionByName(
            filter_valid_addresses(runs, "contract").select("contract"),
            allowMissingColumns=True,
        )
        .groupBy("contract")
        .agg(n_tokens)
        .transform(with_has_code, rpc_replies, F.col("contract"))
        .where(~F.col("has_code"))
        .select(F.lit("no_code"), "contract", F.lit(""), "n_tokens")
    )
    return missing_content.union(missing_code)


def reconcile_mint_events(transfer_events: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Reconcile mint events from receipts with the registry to find mints missing from the log."""
    tx_key = ["tx_hash", "contract"]
    mint_events = transfer_events.where("is_mint").select(
        *tx_key, "token_id", "receiver"
    )
    logged_tokens = checkpoint_eagerly(
        registry.tokens(mint_log).select(*tx_key, "token_id", "owner")
    )
    min_token_ids = logged_tokens.groupBy(*tx_key).agg(
        F.min("token_id").alias("lowest_id")
    )
    has_same_id = F.isnotnull("owner")
    verdict = (
        F.when(F.isnull("lowest_id"), "not_logged")
        .when(~has_same_id, "id_differs")
        .when(F.col("owner") == F.col("receiver"), "agrees")
        .otherwise("owner_differs")
    )
    registry_id = F.when(has_same_id, F.col("token_id")).otherwise(F.col("lowest_id"))
    return (
        mint_events.dropna()
        .distinct()
        .transform(lookup, logged_tokens, [*tx_key, "token_id"])
        .transform(lookup, min_token_ids, tx_key)
        .select(
            *mint_events.columns,
            verdict.alias("verdict"),
            registry_id.alias("registry_token_id")
        )
    )


def compute_supply_drift(rpc_replies: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Compare each supply reported by the node with the number of mints logged as of that time."""
    logged_mints = (
        registry.normalize_mint_log(mint_log)
        .select("contract", "mint_seq", "logged_at")
        .distinct()
    )
    events = checkpoint_eagerly(
        extract_supply_readings(rpc_replies).unionByName(
            logged_mints, allowMissingColumns=True
        )
    )
    is_reading = F.isnotnull("call_id")
    order_by = [
        F.unix_micros(F.coalesce("called_at", "logged_at")),
        is_reading.cast("bigint"),
        F.coalesce("call_id", "mint_seq"),
    ]
    aggregates = {
        "logged_supply": running_sum((~is_reading).cast("int")),
        "last_logged_at": running_max("logged_at"),
    }
    drift = (F.col("node_supply") - F.col("logged_supply")).alias("drift")
    return (
        with_running_aggregates(events, ["contract"], order_by, aggregates)
        .where(is_reading)
        .select(
            "call_id",
            "contract",
            "node_supply",
            "logged_supply",
            drift,
            "last_logged_at",
        )
    )
