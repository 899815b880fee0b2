"""The token registry, rebuilt from the mint log.

The contracts can only mint, so a token is always owned by its recipient. A mint to the zero address
consumes an id and counts toward the supply, but lookups treat that token as nonexistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import ZERO_ADDRESS
from ledgerloom.functions.numbers import is_digits
from ledgerloom.functions.text import lower_non_empty, null_if_empty
from ledgerloom.operators.activity import NFT_TRANSFERS
from ledgerloom.operators.grouped import lookup, running_sum, with_running_aggregates
from ledgerloom.operators.validation import filter_valid_addresses

TOKEN_KEY = ("contract", "token_id")


def has_owner() -> Column:
    return F.col("owner") != ZERO_ADDRESS


def normalize_mint_log(mint_log: DataFrame) -> DataFrame:
    """Lowercase the addresses and hashes in the mint log. Duplicate rows are not removed."""
    return mint_log.select(
        "mint_seq",
        "logged_at",
        F.lower("tx_hash").alias("tx_hash"),
        F.lower("contract").alias("contract"),
        F.lower("recipient").alias("owner"),
        "token_uri",
    )


def mints(mint_log: DataFrame) -> DataFrame:
    """Return deduplicated mints. The key includes ``contract`` to allow predicate pushdown on it."""
    return normalize_mint_log(mint_log).dropDuplicates(["mint_seq", "contract"])


def tokens(mint_log: DataFrame) -> DataFrame:
    """Assign each mint a zero-based ``token_id`` within its contract, in mint order."""
    aggregates = {"token_id": running_sum(F.lit(1))}
    numbered = with_running_aggregates(
        mints(mint_log),
        ["contract"],
        ["mint_seq"],
        aggregates,
        normalize_mint_log(mint_log),
    )
    return numbered.withColumn("token_exists", has_owner())


def with_token(rows: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Add ``owner`` and ``token_uri`` by contract and token id; null if no such token exists."""
    existing = (
        tokens(mint_log).where("token_exists").select(*TOKEN_KEY, "owner", "token_uri")
    )
    return lookup(rows, existing, TOKEN_KEY)


def with_latest_token_id(rows: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Add ``latest_token_id``, the highest id of each row's contract; null if it has no mints."""
    latest_ids = (
        mints(mint_log)
        .groupBy("contract")
        .agg((F.count("*") - 1).alias("latest_token_id"))
    )
    return lookup(rows, latest_ids, ["contract"])


def lookup_nft_owners(raw_activity: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Look up the owner of each distinct NFT in raw activity. Non-numeric ids match no token."""
    token_text = F.col("token_text")
    nft_keys = (
        raw_activity.where(F.col("feed") == NFT_TRANSFERS)
        .select(
            lower_non_empty(F.col("token_contract")).alias("contract"),
            null_if_empty(F.col("token_id")).alias("token_text"),
        )
        .dropna()
        .distinct()
        .withColumn(
            "token_id", F.when(is_digits(token_text), token_text.try_cast("bigint"))
        )
    )
    return with_token(nft_keys, mint_log).select(
        "contract",
        token_text,
        F.isnotnull("owner").alias("token_exists"),
        "owner",
        "token_uri",
    )


def balances(mint_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count tokens per contract and owner, with 0 for a run's intended recipient who holds none."""
    recipients = filter_valid_addresses(runs, "contract", "recipient")
    recipients = recipients.select("contract", F.col("recipient").alias("owner"))
    return (
        normalize_mint_log(mint_log)
        .unionByName(recipients, allowMissingColumns=True)
        .where(has_owner())
        .groupBy("contract", "owner")
        .agg(F.count_distinct("mint_seq").alias("balance"))
    )


def summarize_token_supply(mint_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the supply, holder count and latest token of each contract in the mint log or runs."""
    uri = F.when(has_owner(), F.col("token_uri")).alias("token_uri")
    holdings = (
        mints(mint_log)
        .groupBy("owner", "contract")
        .agg(
            F.count("*").alias("balance"),
            F.max(F.struct("mint_seq", uri)).alias("latest"),
        )
    )
    run_contracts = filter_valid_addresses(runs, "contract").select(
        "contract", F.lit(0).alias("balance")
    )
    supply = F.sum("balance")
    return (
        holdings.unionByName(run_contracts, allowMissingColumns=True)
        .groupBy("contract")
        .agg(
            supply.alias("supply"),
            F.count_if(has_owner()).alias("n_holders"),
            F.when(supply > 0, supply - 1).alias("latest_token_id"),
            F.max("latest")["token_uri"].alias("latest_token_uri"),
        )
    )
