"""Queries that backfill a streaming job from a stored table and return its final state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.streaming import (
    activity,
    confirmations,
    corrections,
    dashboard,
    exports,
    pages,
    registry,
    tokens,
)
from ledgerloom.streaming.landing import AVAILABLE_NOW, read_table_as_stream
from ledgerloom.workspace import new_temp_path


def _run_streaming_backfill(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    folder: str,
    table: str,
    **options
) -> str:
    """Run a streaming job over an entire input table and return its output path."""
    output_path = new_temp_path(spark, "stream")
    start(
        read_table_as_stream(spark, folder, table), output=output_path, **options
    ).awaitTermination()
    return output_path


def stream_live_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each account feed's dashboard summary from the activity stream."""
    output_path = _run_streaming_backfill(
        activity.keep_summaries, spark, folder, "activity"
    )
    return activity.summaries_table(spark, output_path).read()


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate counts and volume by chain, feed and event-time hour, including late transfers."""
    output_path = _run_streaming_backfill(
        activity.keep_hourly_volume, spark, folder, "activity"
    )
    return activity.volume_table(spark, output_path).read()


def stream_large_transfer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per monitored account and transaction that transfers at least 100 ether."""
    output_path = _run_streaming_backfill(
        activity.raise_alerts, spark, folder, "activity"
    )
    return activity.alerts_table(spark, output_path).read()


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest API responses into typed records for each run."""
    runs = read_table(spark, folder, "runs")
    output_path = _run_streaming_backfill(
        pages.keep_records, spark, folder, "api_pages", runs=runs
    )
    records = pages.records_table(spark, output_path).read()
    return records.select(
        "run_id", "position", "block_number", "epoch_s", "tx_hash", "value_wei"
    )


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count files, records and rejected lines per run as export files arrive."""
    output_path = _run_streaming_backfill(
        exports.load_exports, spark, folder, "export_files"
    )
    return exports.counts_table(spark, output_path).read()


def stream_token_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update owner balances and contract supplies from the mint log."""
    output_path = _run_streaming_backfill(
        tokens.keep_balances, spark, folder, "mint_log"
    )
    return tokens.read_balances_with_supply(spark, output_path)


def stream_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each sent transaction's outcome from streaming submissions and receipt polls."""
    submissions, polls = read_tables(spark, folder, "submissions", "receipts")
    outcomes = confirmations.backfill_confirmations(
        submissions, polls, new_temp_path(spark, "stream")
    )
    return outcomes.withColumn("latency_ms", F.expr("latency_us div 1000")).drop(
        "latency_us"
    )


def stream_send_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sent transaction's outcome within its timeout and its final outcome.

    The final outcome uses the latest receipt, regardless of how late it arrives.
    """
    submissions, polls = read_tables(spark, folder, "submissions", "receipts")
    return corrections.backfill_corrections(
        submissions, polls, new_temp_path(spark, "stream")
    )


def stream_registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token registry's daily change feed.

    The feed adds new token IDs, and retracts and reissues those shifted by a late-arriving mint.
    """
    mint_log = read_table(spark, folder, "mint_log")
    return registry.backfill_registry(mint_log, new_temp_path(spark, "stream"))


def stream_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's summary and content as exports, upload responses and pins arrive."""
    output_path = new_temp_path(spark, "stream")
    runs = read_table(spark, folder, "runs")
    streams = (
        read_table_as_stream(spark, folder, table)
        for table in dashboard.STREAMED_TABLES
    )
    dashboard.keep_dashboard(
        *streams, runs, output_path, AVAILABLE_NOW
    ).awaitTermination()
    return dashboard.dashboard_table(spark, output_path).read()
