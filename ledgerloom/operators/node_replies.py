"""Decode and aggregate stored JSON-RPC replies from a blockchain node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.amounts import cut_ether_text
from ledgerloom.functions.numbers import hex_to_digits, hex_to_long
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.costly import once
from ledgerloom.operators.grouped import (
    first_per_key,
    lookup,
    running_max,
    with_running_aggregates,
)
from ledgerloom.workspace import checkpoint_eagerly

BLOCK_NUMBER_METHOD = "eth_blockNumber"
TOTAL_SUPPLY_METHOD = "eth_call"
BALANCE_METHOD = "eth_getBalance"
CODE_METHOD = "eth_getCode"
BALANCE_DECIMALS = 6


def decode(replies: DataFrame) -> DataFrame:
    """Classify each call's reply and parse it as a block number, supply, balance or code flag."""
    status = F.col("http_status")
    result = strict_json.as_string(F.col("reply.result"))
    reply_class = (
        F.when(~status.eqNullSafe(200), "http_error")
        .when(F.isnull("reply"), "bad_json")
        .when(F.isnotnull("reply.error"), "rpc_error")
        .when(result.isNull(), "no_result")
        .otherwise("ok")
    )

    def get_result(method: str) -> Column:
        return F.when(F.col("rpc_method") == method, F.col("answer"))

    error = F.when(F.col("reply_class") == "rpc_error", F.col("reply.error"))
    message = strict_json.as_object(error, {"message": "message"})["message"]
    reply = strict_json.parse_object(
        F.col("body"), {"result": "result", "error": "error"}
    )
    return (
        replies.withColumn("reply", once(reply))
        .withColumn("reply_class", reply_class)
        .withColumn("answer", F.when(F.col("reply_class") == "ok", result))
        .withColumns(
            {
                "message": message,
                "balance_wei": hex_to_digits(get_result(BALANCE_METHOD)),
            }
        )
        .select(
            "call_id",
            "called_at",
            F.lower("address").alias("address"),
            "reply_class",
            strict_json.as_string(F.col("message")).alias("error_message"),
            hex_to_long(get_result(BLOCK_NUMBER_METHOD)).alias("block_number"),
            hex_to_long(get_result(TOTAL_SUPPLY_METHOD)).alias("supply"),
            cut_ether_text(F.col("balance_wei"), BALANCE_DECIMALS).alias("balance_eth"),
            (~get_result(CODE_METHOD).isin("", "0x")).alias("has_code"),
        )
        .dropDuplicates(["call_id"])
    )


def with_has_code(rows: DataFrame, replies: DataFrame, address: Column) -> DataFrame:
    """Add ``has_code``: whether the latest successful ``eth_getCode`` found code at ``address``."""
    code_replies = decode(replies.where(F.col("rpc_method") == CODE_METHOD)).where(
        F.isnotnull("has_code")
    )
    latest_replies = first_per_key(
        code_replies, ["address"], [F.desc("called_at"), F.desc("call_id")]
    )
    code_flags = latest_replies.select(F.col("address").alias("_probed"), "has_code")
    return (
        lookup(rows.withColumn("_probed", F.lower(address)), code_flags, ["_probed"])
        .fillna(False, ["has_code"])
        .drop("_probed")
    )


def extract_supply_readings(replies: DataFrame) -> DataFrame:
    """Extract each total supply reported by the node, with its contract and call time."""
    return (
        decode(replies.where(F.col("rpc_method") == TOTAL_SUPPLY_METHOD))
        .dropna(subset=["supply", "address"])
        .select(
            "call_id",
            "called_at",
            F.col("address").alias("contract"),
            F.col("supply").alias("node_supply"),
        )
    )


def get_latest_address_state(replies: DataFrame) -> DataFrame:
    """Return the latest valid result of each type and the failure count per queried address."""
    call_order = F.struct("called_at", "call_id")
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), call_order)).alias(name)
        for name in ("has_code", "supply", "balance_eth")
    ]
    return (
        decode(replies.where(F.isnotnull("address")))
        .groupBy("address")
        .agg(
            *latest_values,
            F.count("*").alias("n_calls"),
            F.count_if(F.col("reply_class") != "ok").alias("n_failed"),
            F.max("called_at").alias("last_called_at"),
        )
    )


def compute_daily_chain_head(replies: DataFrame) -> DataFrame:
    """Summarize block number calls per UTC date and forward-fill the last known block.

    This uses the most recently reported block rather than the highest, since a node may lag.
    """
    call_order = F.struct("called_at", "call_id")
    reply = F.struct("reply_class", "error_message", "block_number")
    reading = F.when(
        F.isnotnull("block_number"), F.struct("called_at", "call_id", "block_number")
    )
    daily_stats = checkpoint_eagerly(
        decode(replies.where(F.col("rpc_method") == BLOCK_NUMBER_METHOD))
        .groupBy(utc_date(F.col("called_at")).alias("call_date"))
        .agg(
            F.count("*").alias("n_probes"),
            F.count_if(F.col("reply_class") != "ok").alias("n_failed"),
            F.max_by(reply, call_order).alias("last"),
            F.max(reading).alias("reading"),
        )
    )
    with_previous = with_running_aggregates(
        daily_stats, [], [F.unix_date("call_date")], {"earlier": running_max("reading")}
    )
    latest_reading = F.coalesce("reading", "earlier")
    return with_previous.select(
        "call_date",
        "n_probes",
        "n_failed",
        "last.reply_class",
        "last.error_message",
        (F.col("last.reply_class") == "ok").alias("is_connected"),
        F.coalesce("last.block_number", F.lit(0)).alias("shown_block"),
        latest_reading["block_number"].alias("latest_block"),
        latest_reading["called_at"].alias("latest_block_at"),
    )
