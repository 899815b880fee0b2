"""Decode transaction receipts returned by nodes, either bare or in a JSON-RPC ``result``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.addresses import ZERO_ADDRESS
from ledgerloom.functions.numbers import hex_to_long
from ledgerloom.functions.text import lower_non_empty
from ledgerloom.operators.costly import once, spread

# The first topic of the standard event Transfer(address,address,uint256).
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
REVERTED_STATUS = "0x0"

_RECEIPT_KEYS = {
    "status": "status",
    "block_number": "blockNumber",
    "gas_used": "gasUsed",
    "gas_price": "effectiveGasPrice",
    "contract_address": "contractAddress",
    "logs": "logs",
}


def decode(polls: DataFrame) -> DataFrame:
    """Apply ``decode_polls`` and deduplicate polls that were stored more than once."""
    return decode_polls(polls).dropDuplicates(["poll_id", "is_receipt"])


def decode_polls(polls: DataFrame, with_uri_data: bool = False) -> DataFrame:
    """Decode each poll into a typed row. Columns after ``is_receipt`` are null for non-receipts.

    A receipt without a status is treated as successful and flagged with ``status_assumed``.
    ``transfers`` lists its Transfer logs and ``logged_token_id`` is the token id of the first one.
    If ``with_uri_data`` is set, each transfer gets ``uri_data`` from the next log, provided that
    log refers to the same token and owner.
    """

    def get_receipt_field(name: str) -> Column:
        return F.when(
            F.col("is_receipt"), F.coalesce(f"bare.{name}", f"wrapped.{name}")
        )

    parsed_body = strict_json.parse_object(
        F.col("body"), {**_RECEIPT_KEYS, "result": "result"}
    )
    result = F.col("bare.result")
    parsed_polls = (
        spread(polls)
        .withColumn("bare", once(parsed_body))
        .withColumn(
            "is_receipt",
            strict_json.is_list(F.col("bare.logs")) | strict_json.is_object(result),
        )
        .withColumn("wrapped", strict_json.as_object(result, _RECEIPT_KEYS))
        .withColumns({name: get_receipt_field(name) for name in _RECEIPT_KEYS})
    )

    def parse_string(name: str) -> Column:
        return strict_json.as_string(F.col(name))

    is_receipt = F.col("is_receipt")
    numeric_fields = ("block_number", "gas_used", "gas_price")
    decoded = parsed_polls.select(
        "poll_id",
        F.lower("tx_hash").alias("tx_hash"),
        "seen_at",
        is_receipt,
        F.when(is_receipt, ~parse_string("status").eqNullSafe(REVERTED_STATUS)).alias(
            "succeeded"
        ),
        F.when(is_receipt, F.isnull("status")).alias("status_assumed"),
        *(hex_to_long(parse_string(name)).alias(name) for name in numeric_fields),
        lower_non_empty(parse_string("contract_address")).alias("contract_address"),
        _transfer_logs(F.col("logs"), with_uri_data).alias("transfers"),
    )
    return decoded.withColumn(
        "logged_token_id", _parse_token_id(F.get("transfers.topics", 0))
    )


def extract_transfer_events(receipts: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode decoded receipts into one row per Transfer log. Mints come from the zero address."""
    topics = F.col("topics")

    def extract_address(index: int) -> Column:
        return F.lower(F.concat(F.lit("0x"), F.right(F.get(topics, index), F.lit(40))))

    return (
        receipts.select("poll_id", "tx_hash", F.inline("transfers"))
        .select(
            "poll_id",
            "log_no",
            "tx_hash",
            F.lower("address").alias("contract"),
            extract_address(1).alias("sender"),
            extract_address(2).alias("receiver"),
            F.lower(F.get(topics, 3)).alias("token_hex"),
            _parse_token_id(topics).alias("token_id"),
            *extra_fields,
        )
        .withColumn("is_mint", F.col("sender").eqNullSafe(ZERO_ADDRESS))
    )


def _transfer_logs(logs: Column, with_uri_data: bool) -> Column:
    string_fields = ("address", "data") if with_uri_data else ("address",)

    def parse_log(log: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("log_no"),
            *(strict_json.as_string(log[name]).alias(name) for name in string_fields),
            F.transform(
                strict_json.as_list(log["topics"]), strict_json.as_string
            ).alias("topics"),
        )

    keys = {name: name for name in (*string_fields, "topics")}
    log_objects = F.transform(
        strict_json.as_list(logs), lambda log: strict_json.as_object(log, keys)
    )
    parsed_logs = F.transform(log_objects, parse_log)
    if with_uri_data:
        parsed_logs = F.get(F.transform(F.array(parsed_logs), _with_uri_data), 0)
    return F.filter(parsed_logs, lambda log: F.get(log["topics"], 0) == TRANSFER_TOPIC)


def _with_uri_data(logs: Column) -> Column:
    def get_match_key(log: Column, first_topic: int) -> list[Column]:
        topics = (F.get(log["topics"], first_topic + offset) for offset in (0, 1))
        return [F.lower(value) for value in (log["address"], *topics)]

    def add_uri_data(log: Column, index: Column) -> Column:
        next_log = F.get(logs, index + 1)
        is_match = F.array_size(next_log["topics"]) == 3
        for left, right in zip(
            get_match_key(log, 2), get_match_key(next_log, 1), strict=True
        ):
            is_match &= left == right
        return log.withField("uri_data", F.when(is_match, next_log["data"])).dropFields(
            "data"
        )

    return F.transform(logs, add_uri_data)


def _parse_token_id(topics: Column) -> Column:
    """Parse the token id from the fourth topic; null for fungible token transfers, which omit it."""
    return hex_to_long(F.get(topics, 3))
