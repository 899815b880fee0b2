"""Chain-wide reports over typed activity: payments, fees, token positions and NFT holders."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_positive, sum_limbs, limbs_to_digits
from ledgerloom.functions.numbers import is_digits, lenient_long, normalize_digits
from ledgerloom.functions.text import lower_non_empty
from ledgerloom.functions.times import date_to_periods, utc_date
from ledgerloom.operators.activity import (
    NFT_TRANSFERS,
    TOKEN_TRANSFERS,
    explode_by_side,
    is_failed,
)
from ledgerloom.operators.grouped import compute_exact_quantiles
from ledgerloom.operators.ledger import (
    extract_payments,
    extract_priced_transactions,
    transfers,
)
from ledgerloom.workspace import checkpoint_eagerly

GAS_PRICE_QUANTILES = {
    "median_gas_price": Fraction(1, 2),
    "p90_gas_price": Fraction(9, 10),
}


def rollup_payments(activity: DataFrame) -> DataFrame:
    """Aggregate payments, distinct parties and exact volume per chain by day, month and overall."""
    is_sender = F.col("is_sender")
    # Pre-aggregate by address and day so fewer rows are exploded across the three grains.
    daily = (
        explode_by_side(extract_payments(activity))
        .groupBy("chain_id", utc_date(F.col("ts")).alias("day"), "address", "is_sender")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("sum"),
            F.max("amount").alias("max"),
        )
    )
    return (
        daily.select("*", F.inline(date_to_periods(F.col("day"))))
        .groupBy("chain_id", "grain", "period", "address", "is_sender")
        .agg(
            F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.max("max").alias("max")
        )
        .groupBy("chain_id", "grain", "period")
        .agg(
            F.sum(F.when(is_sender, F.col("n"))).alias("n_payments"),
            F.count_if(is_sender).alias("n_senders"),
            F.count_if(~is_sender).alias("n_receivers"),
            F.sum(F.when(is_sender, F.col("sum"))).cast("string").alias("total_wei"),
            F.max("max").cast("string").alias("max_wei"),
        )
    )


def compute_daily_fees(activity: DataFrame) -> DataFrame:
    """Compute total fees, failed fees and exact gas price quantiles per chain and UTC date."""
    group_keys = ["chain_id", "tx_date"]
    gas_used = F.col("gas_used").cast("decimal(10,0)")
    by_price = checkpoint_eagerly(
        extract_priced_transactions(activity)
        .groupBy("chain_id", utc_date(F.col("ts")).alias("tx_date"), "gas_price")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(is_failed()).alias("n_failed"),
            F.sum(gas_used).alias("gas"),
            F.sum(F.when(is_failed(), gas_used).otherwise(0)).alias("failed_gas"),
        )
    )
    price = F.col("gas_price").cast("decimal(15,0)")
    fees = by_price.groupBy(*group_keys).agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("n_failed").alias("n_failed"),
        F.sum(price * F.col("gas")).cast("string").alias("fee_wei"),
        F.sum(price * F.col("failed_gas")).cast("string").alias("failed_fee_wei"),
    )
    quantiles = compute_exact_quantiles(
        by_price, group_keys, "gas_price", "n_transactions", GAS_PRICE_QUANTILES
    )
    return fees.join(quantiles, group_keys)


def compute_token_positions(activity: DataFrame) -> DataFrame:
    """Compute units received minus sent per fungible token and address, at arbitrary precision."""
    is_sender = F.col("is_sender")
    token_transfers = (
        transfers(activity, TOKEN_TRANSFERS)
        .withColumn("token_contract", lower_non_empty(F.col("token_contract")))
        .dropna(subset=["token_contract", "from_address", "to_address"])
        .where(is_positive(F.col("value_wei")))
    )
    return (
        explode_by_side(token_transfers)
        .groupBy("chain_id", "token_contract", "address")
        .agg(
            F.count_if(~is_sender).alias("n_in"),
            F.count_if(is_sender).alias("n_out"),
            sum_limbs(F.col("value_wei"), F.when(is_sender, -1).otherwise(1)).alias(
                "net_units"
            ),
        )
        .withColumn("net_units", limbs_to_digits(F.col("net_units")))
    )


def get_latest_nft_holders(activity: DataFrame) -> DataFrame:
    """Return the receiver of each NFT's latest transfer, by block, log index and ``seq``."""
    token_keys = ["token_id", "token_contract", "chain_id"]
    log_index = lenient_long(F.col("entry_no"))
    return (
        transfers(activity, NFT_TRANSFERS)
        .withColumn("token_contract", lower_non_empty(F.col("token_contract")))
        .dropna(subset=["token_contract", "to_address"])
        .where(is_digits(F.col("token_id")))
        .withColumn("token_id", normalize_digits(F.col("token_id")))
        .groupBy(*token_keys, "to_address")
        .agg(
            F.max(F.struct("block_number", log_index, "seq", "to_address")).alias(
                "last"
            ),
            F.count("*").alias("n_transfers"),
        )
        .groupBy(*token_keys)
        .agg(
            F.max("last")["to_address"].alias("holder"),
            F.max("last")["seq"].alias("last_seq"),
            F.max("last")["block_number"].alias("last_block"),
            F.sum("n_transfers").alias("n_transfers"),
            F.count("*").alias("n_holders"),
        )
    )
