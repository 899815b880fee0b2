"""Convert raw activity records, in which every API field is a string, to typed records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import ZERO_ADDRESS, ZERO_HASH
from ledgerloom.functions.amounts import wei_to_ether, abs_amount
from ledgerloom.functions.numbers import lenient_long, whole_number
from ledgerloom.functions.text import lower_non_empty
from ledgerloom.functions.times import MAX_EPOCH_S, epoch_to_timestamp

# Keys list their most selective column first, because Spark sorts fastest on the leading column.
ACCOUNT_KEY = ("account", "chain_id")
ACCOUNT_FEED_KEY = (*ACCOUNT_KEY, "feed")

TRANSACTIONS = "txlist"
INTERNAL_TRANSFERS = "txlistinternal"
TOKEN_TRANSFERS = "tokentx"
NFT_TRANSFERS = "tokennfttx"
ETHER_FEEDS = (TRANSACTIONS, INTERNAL_TRANSFERS)
FEEDS = (*ETHER_FEEDS, TOKEN_TRANSFERS, NFT_TRANSFERS)

MAX_DECIMAL_DIGITS = 38


def normalize_records(raw_records: DataFrame) -> DataFrame:
    """Cast raw records to their canonical types. Invalid values never fail the job or drop a row.

    ``block_number`` and ``epoch_s`` (from ``time_stamp``) are parsed as integers, or 0 if invalid.
    ``ts`` is the timestamp and ``is_dated`` flags whether it is in the valid range. Accounts,
    hashes and addresses are lowercased. A missing block, time or value column defaults to zero,
    and all other columns pass through.
    """
    input_columns = set(raw_records.columns)
    required = {
        name: F.col(name).cast("string") if name in input_columns else F.lit("0")
        for name in ("block_number", "time_stamp", "value_raw")
    }
    normalized = {
        **required,
        "block_number": lenient_long(required["block_number"]),
        "epoch_s": lenient_long(required["time_stamp"]),
    }
    for name in input_columns & {"tx_hash", "from_address", "to_address"}:
        normalized[name] = lower_non_empty(F.col(name))
    if "account" in input_columns:
        normalized["account"] = F.lower("account")
    epoch_s = F.col("epoch_s")
    return raw_records.withColumns(normalized).withColumns(
        {"ts": epoch_to_timestamp(epoch_s), "is_dated": epoch_s.between(1, MAX_EPOCH_S)}
    )


def with_amounts(records: DataFrame) -> DataFrame:
    """Parse ``value_raw`` as an arbitrary-precision amount. Null and invalid values become 0.

    Adds ``value_wei`` (an integer string), ``value_eth`` (always wei / 10^18, regardless of token
    decimals), ``is_parsed``, and ``is_overflow`` for amounts exceeding Spark's decimal precision.
    """
    parsed, wei = F.col("_parsed"), F.col("value_wei")
    is_overflow = F.octet_length(abs_amount(wei)) > MAX_DECIMAL_DIGITS
    return (
        records.withColumn("_parsed", whole_number(F.col("value_raw")))
        .withColumns(
            {
                "value_wei": F.coalesce(parsed, F.lit("0")),
                "is_parsed": parsed.isNotNull(),
            }
        )
        .withColumns({"value_eth": wei_to_ether(wei), "is_overflow": is_overflow})
        .drop("_parsed")
    )


def typed(raw_records: DataFrame) -> DataFrame:
    """Normalize records and parse their amounts, producing the input for most other operators."""
    return with_amounts(normalize_records(raw_records))


def is_failed() -> Column:
    """Return whether a record is flagged as failed. False for token feeds, which have no flag."""
    return F.col("is_error").eqNullSafe("1")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def build_placeholder_fields(timestamp: Column) -> dict[str, Column]:
    """Build the raw fields of the placeholder record for an empty feed."""
    zero_fields = (
        "block_number",
        "value_raw",
        "gas",
        "gas_price",
        "gas_used",
        "nonce",
        "is_error",
    )
    return {
        **dict.fromkeys(zero_fields, F.lit("0")),
        "time_stamp": F.unix_seconds(timestamp).cast("string"),
        "tx_hash": F.lit(ZERO_HASH),
        "from_address": F.lit(ZERO_ADDRESS),
        "to_address": F.lit(ZERO_ADDRESS),
        "call_data": F.lit("0x00"),
    }


def explode_by_side(records: DataFrame) -> DataFrame:
    """Explode each record into a sender row and a receiver row.

    Adds ``address``, ``other_address`` and ``is_sender``.
    """

    def build_side(address_col: str, other_address_col: str, is_sender: bool) -> Column:
        return F.struct(
            F.col(address_col).alias("address"),
            F.col(other_address_col).alias("other_address"),
            F.lit(is_sender).alias("is_sender"),
        )

    sides = [
        build_side("from_address", "to_address", True),
        build_side("to_address", "from_address", False),
    ]
    return records.select("*", F.inline(F.array(*sides)))


def get_distinct_addresses(
    records: DataFrame, group_cols: tuple[str, ...] = ACCOUNT_KEY
) -> DataFrame:
    """Return each group's distinct addresses, with ``is_sender`` and ``is_receiver`` flags."""
    return (
        explode_by_side(records)
        .where(F.col("address").isNotNull())
        .groupBy(*group_cols, "address")
        .agg(
            F.bool_or("is_sender").alias("is_sender"),
            F.bool_or(~F.col("is_sender")).alias("is_receiver"),
        )
    )
