"""Streaming jobs over raw activity: live snapshots, hourly volume and large-transfer alerts.

Duplicates can arrive arbitrarily late and invalid records can have far-future timestamps, so none
of these jobs uses a watermark: it would drop valid rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.times import utc_hour_start
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, typed
from ledgerloom.operators.costly import where_once
from ledgerloom.operators.ledger import (
    ALERT_THRESHOLD_WEI,
    TRANSFER_KEY,
    find_large_transfers,
)
from ledgerloom.operators.ranking import SNAPSHOT_SIZE, newest
from ledgerloom.operators.summaries import summarise_snapshots
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    AVAILABLE_NOW,
    StreamSettings,
    start_foreach_batch,
    start_stateful_foreach_batch,
)

_SNAPSHOT_SCHEMA = """
    chain_id BIGINT, account STRING, feed STRING, position BIGINT, seq BIGINT,
    block_number BIGINT, epoch_s BIGINT, tx_hash STRING, from_address STRING, to_address STRING,
    value_wei STRING
"""
_SUMMARY_SCHEMA = """
    chain_id BIGINT, account STRING, feed STRING, snapshot_size BIGINT, sample_size BIGINT,
    latest_seq BIGINT, latest_block BIGINT, unique_addresses BIGINT, addresses STRING,
    hashes STRING
"""
_VOLUME_SCHEMA = """
    chain_id BIGINT, feed STRING, hour_start TIMESTAMP, n_events BIGINT, volume_eth DOUBLE,
    max_eth DOUBLE
"""
_ALERT_SCHEMA = "chain_id BIGINT, account STRING, tx_hash STRING, direction STRING"
_HOURLY_VOLUME_KEY = ("chain_id", "feed", "hour_start")


def snapshots_table(spark: SparkSession, output: str) -> StoredTable:
    layout = sharded_layout(*ACCOUNT_FEED_KEY)
    return StoredTable(
        spark, f"{output}/snapshots", _SNAPSHOT_SCHEMA, ACCOUNT_FEED_KEY, layout
    )


def summaries_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/summaries", _SUMMARY_SCHEMA, ACCOUNT_FEED_KEY)


def volume_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/hourly_volume", _VOLUME_SCHEMA, _HOURLY_VOLUME_KEY
    )


def alerts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/alerts", _ALERT_SCHEMA)


def keep_summaries(
    raw: DataFrame,
    output: str,
    settings: StreamSettings = AVAILABLE_NOW,
    size: int = SNAPSHOT_SIZE,
) -> StreamingQuery:
    """Maintain each account feed's snapshot and summary. Late rows are ranked like any other."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        snapshots = snapshots_table(batch_df.sparkSession, output)
        candidates = batch_df.unionByName(
            snapshots.read_keys(batch_df).drop("position")
        )
        snapshots.upsert(newest(candidates, n=size), batch)
        summaries = summarise_snapshots(snapshots.read_batch(batch))
        summaries_table(batch_df.sparkSession, output).upsert(summaries, batch)

    snapshot_cols = snapshots_table(raw.sparkSession, output).schema.names
    records = typed(raw).select(*(name for name in snapshot_cols if name != "position"))
    return start_foreach_batch(records, process_batch, output, settings)


def keep_hourly_volume(
    raw: DataFrame, output: str, settings: StreamSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the count and volume of deduplicated transfers per chain, feed and hour."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        volume_table(batch_df.sparkSession, output).upsert(batch_df, batch)

    hourly_volume = (
        typed(raw)
        .transform(where_once, F.col("is_dated") & F.isnotnull("tx_hash"))
        .select(*TRANSFER_KEY, "ts", "value_wei", "value_eth")
        .dropDuplicates([*TRANSFER_KEY, "ts", "value_wei"])
        .withColumn("hour_start", utc_hour_start(F.col("ts")))
        .groupBy(*_HOURLY_VOLUME_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.sum(F.greatest("value_eth", F.lit(0.0))).alias("volume_eth"),
            F.max("value_eth").alias("max_eth"),
        )
    )
    return start_stateful_foreach_batch(
        hourly_volume, process_batch, output, settings, "update"
    )


def raise_alerts(
    raw: DataFrame,
    output: str,
    settings: StreamSettings = AVAILABLE_NOW,
    min_wei: int = ALERT_THRESHOLD_WEI,
) -> StreamingQuery:
    """Append one alert per account, transaction and direction that moves ``min_wei`` or more."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        alerts_table(batch_df.sparkSession, output).append(batch_df, batch)

    alerts = find_large_transfers(typed(raw), min_wei).dropDuplicates()
    return start_stateful_foreach_batch(alerts, process_batch, output, settings)
