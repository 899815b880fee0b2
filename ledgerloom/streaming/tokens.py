"""Streaming aggregation of mint events, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.registry import has_owner, normalize_mint_log
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    AVAILABLE_NOW,
    StreamSettings,
    start_stateful_foreach_batch,
)

_BALANCE_SCHEMA = """
    contract STRING, owner STRING, balance BIGINT, last_mint_seq BIGINT, last_token_uri STRING
"""


def balances_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/balances", _BALANCE_SCHEMA, ["owner", "contract"]
    )


def supplies_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/supplies", "contract STRING, supply BIGINT", ["contract"]
    )


def keep_balances(
    mint_log: DataFrame, output: str, settings: StreamSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally maintain owner balances and contract supplies.

    Separate tables avoid rewriting every owner's row on each mint. Only one streaming aggregation
    is allowed here, so each mint is counted under its owner (balance) and a null owner (supply).
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        balances_table(spark, output).upsert(batch_df.where(has_owner()), batch_name)
        supplies = batch_df.where(F.isnull("owner")).withColumnRenamed(
            "balance", "supply"
        )
        supplies_table(spark, output).upsert(supplies, batch_name)

    counts = (
        normalize_mint_log(mint_log)
        .dropDuplicates(["mint_seq"])
        .withColumn("owner", F.explode(F.array("owner", F.lit(None))))
        .groupBy("owner", "contract")
        .agg(
            F.count("*").alias("balance"),
            F.max("mint_seq").alias("last_mint_seq"),
            F.max_by("token_uri", "mint_seq").alias("last_token_uri"),
        )
    )
    return start_stateful_foreach_batch(
        counts, process_batch, output, settings, "update"
    )


def read_balances_with_supply(spark: SparkSession, output: str) -> DataFrame:
    """Return the current balances joined with each contract's supply."""
    supplies = supplies_table(spark, output).read()
    return lookup(balances_table(spark, output).read(), supplies, ["contract"])
