"""Deduplicate transfers across accounts and fetches.

A *payment* is a successful transfer of a positive, plausible amount of ether.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import EXACT_DECIMAL, is_positive, sort_key
from ledgerloom.functions.numbers import digits_to_long
from ledgerloom.operators.activity import (
    ETHER_FEEDS,
    FEEDS,
    INTERNAL_TRANSFERS,
    NFT_TRANSFERS,
    TOKEN_TRANSFERS,
    TRANSACTIONS,
    is_failed,
)
from ledgerloom.operators.costly import where_once
from ledgerloom.operators.records import FETCH_ORDER, get_latest_fetch

TRANSACTION_KEY = ("tx_hash", "chain_id")
TRANSFER_KEY = ("tx_hash", "entry_no", "chain_id", "feed")

# 10^27 wei is several times the total ether supply; any amount that large is a data error.
MAX_PAYMENT_DIGITS = 27
MAX_GAS_PRICE_DIGITS = 15
MAX_GAS_USED_DIGITS = 10
ALERT_THRESHOLD_WEI = 100 * 10**18


def is_payment() -> Column:
    wei = F.col("value_wei")
    return (
        F.col("feed").isin(*ETHER_FEEDS)
        & F.col("is_dated")
        & ~is_failed()
        & F.isnotnull("from_address")
        & F.isnotnull("to_address")
        & is_positive(wei)
        & (F.length(wei) <= MAX_PAYMENT_DIGITS)
    )


def transfers(records: DataFrame, *feeds: str) -> DataFrame:
    """Return the latest fetch of each transfer in the given feeds, dropping rows without a hash."""
    filtered = records.where(F.isnotnull("tx_hash") & F.col("feed").isin(*feeds))
    return get_latest_fetch(filtered, TRANSFER_KEY)


def extract_payments(records: DataFrame) -> DataFrame:
    """Extract payments from typed records and add ``amount`` as an exact decimal."""
    payments = transfers(records, *ETHER_FEEDS).where(is_payment())
    return payments.withColumn("amount", F.col("value_wei").try_cast(EXACT_DECIMAL))


def extract_priced_transactions(records: DataFrame) -> DataFrame:
    """Return dated transactions with a valid ``gas_price`` and ``gas_used``, cast to BIGINT."""
    gas_columns = {
        "gas_price": digits_to_long(F.col("gas_price"), MAX_GAS_PRICE_DIGITS),
        "gas_used": digits_to_long(F.col("gas_used"), MAX_GAS_USED_DIGITS),
    }
    return (
        transfers(records, TRANSACTIONS)
        .where("is_dated")
        .withColumns(gas_columns)
        .dropna(subset=list(gas_columns))
    )


def build_ledger(records: DataFrame) -> DataFrame:
    """Deduplicate the transfers of all feeds, adding ``is_payment`` and an account count to each."""
    value_columns = (
        "from_address",
        "to_address",
        "epoch_s",
        "is_dated",
        "value_wei",
        "is_error",
    )
    return (
        records.where(F.isnotnull("tx_hash"))
        .groupBy(*TRANSFER_KEY, "account")
        .agg(F.max(F.struct(*FETCH_ORDER, *value_columns)).alias("latest"))
        .groupBy(*TRANSFER_KEY)
        .agg(F.max("latest").alias("latest"), F.count("*").alias("n_accounts"))
        .select(*TRANSFER_KEY, "latest.*", "n_accounts")
        .withColumn("is_payment", is_payment())
    )


def find_large_transfers(
    records: DataFrame, min_wei: int = ALERT_THRESHOLD_WEI
) -> DataFrame:
    """Return the account, hash and ``direction`` of typed records moving at least ``min_wei``."""
    is_large = sort_key(F.col("value_wei")) >= sort_key(F.lit(str(min_wei)))
    direction = F.when(F.col("from_address") == F.col("account"), "out").otherwise("in")
    return (
        records.where(
            F.col("feed").isin(*ETHER_FEEDS) & F.isnotnull("tx_hash") & ~is_failed()
        )
        .transform(where_once, is_large)
        .select("chain_id", "account", "tx_hash", direction.alias("direction"))
    )


def assemble_transactions(records: DataFrame) -> DataFrame:
    """Aggregate typed records from all accounts and feeds into one row per transaction.

    Each row has record and transfer counts, the exact payment total ``paid_wei``, and the fields
    of the main transfer, which is the one with the highest ``seq`` in the transactions feed.
    """
    record_stats = records.groupBy(*TRANSACTION_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account").alias("n_accounts"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    feed_by_count_column = {
        "n_internal": INTERNAL_TRANSFERS,
        "n_token": TOKEN_TRANSFERS,
        "n_nft": NFT_TRANSFERS,
    }
    payment_amount = F.when(is_payment(), F.col("value_wei")).try_cast(EXACT_DECIMAL)
    main_fields = F.struct(
        F.col("seq").alias("main_seq"), "block_number", "from_address", "to_address"
    )
    transfer_stats = transfers(records, *FEEDS).groupBy(*TRANSACTION_KEY)
    transfer_stats = transfer_stats.agg(
        *(
            F.count_if(F.col("feed") == feed).alias(name)
            for name, feed in feed_by_count_column.items()
        ),
        F.sum(payment_amount).cast("string").alias("paid_wei"),
        F.max(F.when(F.col("feed") == TRANSACTIONS, main_fields)).alias("main"),
    )
    joined = (
        record_stats.join(transfer_stats, list(TRANSACTION_KEY), "left")
        .select("*", "main.*")
        .drop("main")
    )
    return joined.fillna({**dict.fromkeys(feed_by_count_column, 0), "paid_wei": "0"})
