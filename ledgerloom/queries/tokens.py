"""Queries over the token registry."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import minting, registry, token_checks
from ledgerloom.plans import tokens
from ledgerloom.queries.sends import extract_transfers
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.workspace import new_temp_path


def assign_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Build the registry of token owners and URIs, with zero-based IDs per contract."""
    mint_log = read_table(spark, folder, "mint_log")
    return tokens.build_registry(mint_log, new_temp_path(spark, "registry"))


def lookup_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the registered owner and URI of each NFT in account activity."""
    return registry.lookup_nft_owners(
        *read_tables(spark, folder, "activity", "mint_log")
    )


def owner_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per contract and owner, with 0 for intended recipients who hold none."""
    return registry.balances(*read_tables(spark, folder, "mint_log", "runs"))


def token_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize supply, holders and latest token per contract, including those with no mints."""
    return registry.summarize_token_supply(
        *read_tables(spark, folder, "mint_log", "runs")
    )


def verify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each run's contract has code, its token exists and the content is available."""
    inputs = read_tables(spark, folder, "runs", "mint_log", "pins", "rpc_replies")
    return tokens.verify(*inputs, new_temp_path(spark, "verify"))


def verify_minted_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the registry URI matches the submitted URI for each successful mint."""
    submissions, polls, mint_log = read_tables(
        spark, folder, "submissions", "receipts", "mint_log"
    )
    return token_checks.verify_token_uris(
        minting.resolve_mints(submissions, polls), mint_log
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find token URIs with no stored content and contracts with no code."""
    inputs = read_tables(spark, folder, "mint_log", "pins", "runs", "rpc_replies")
    return token_checks.find_broken_references(*inputs)


def reconcile_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile mint events from receipts against the registry."""
    mint_log = read_table(spark, folder, "mint_log")
    return token_checks.reconcile_mint_events(
        extract_transfers(spark, folder), mint_log
    )


def supply_reading_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how far the mint log lagged behind the node at each contract supply reading."""
    return token_checks.compute_supply_drift(
        *read_tables(spark, folder, "rpc_replies", "mint_log")
    )


def index_minted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Index minted tokens from receipts with owner and URI, flagging those in the mint log."""
    inputs = read_tables(spark, folder, "receipts", "mint_log")
    return tokens.index_minted_tokens(*inputs, new_temp_path(spark, "tokens"))
