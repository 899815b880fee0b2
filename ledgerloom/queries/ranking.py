"""Snapshot, top transfer and pagination queries over the activity archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import ranking
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY
from ledgerloom.operators.artifacts import serialize_snapshots
from ledgerloom.plans.archive import chart_latest_records
from ledgerloom.queries.inputs import FEED_COLUMNS, read_typed_activity
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import new_temp_path, spooled

LAST_PUBLICATION = datetime(2025, 2, 22, tzinfo=UTC)


def chart_series_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest of the latest 200 transactions across the archive."""
    series = chart_latest_records(
        read_table(spark, folder, "activity"), new_temp_path(spark, "chart")
    )
    return series.select("rank", "label", "seq", "tx_hash", "value_wei", "value_label")


def chart_series_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest of the latest 200 records per account feed, with chart labels."""
    series = ranking.chart_series(
        ranking.newest(read_typed_activity(spark, folder)), ties=["position"]
    )
    return series.select(
        *FEED_COLUMNS, "rank", "label", "seq", "value_eth", "value_label"
    )


def newest_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account feed's snapshot: its latest 200 records, ranked newest first."""
    snapshots = ranking.newest(read_typed_activity(spark, folder))
    return snapshots.select(*FEED_COLUMNS, "position", "seq", "epoch_s", "tx_hash")


def top_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest transfers in each account feed's full history."""
    top_transfers = ranking.largest(read_typed_activity(spark, folder))
    return top_transfers.select(
        *FEED_COLUMNS, "rank", "seq", "tx_hash", "value_wei", "value_eth"
    )


def top_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chart statistics per account feed: row count, and max and min top-ten amounts."""
    return ranking.compute_top_k_stats(read_typed_activity(spark, folder)).select(
        *FEED_COLUMNS,
        "n_rows",
        "n_top",
        "max_wei",
        "min_top_wei",
        "max_eth",
        "min_top_eth"
    )


def paginate_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each account feed as the API does: at most 100 pages of 100 records."""
    records = spooled(
        read_typed_activity(spark, folder).select("seq", *FEED_COLUMNS, "block_number")
    )
    pages = ranking.paginate(records)
    return pages.select("seq", *FEED_COLUMNS, "page_no", "position", "block_number")


def content_address_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and CID of each account feed's snapshot, serialized as JSON Lines."""
    serialized_df = serialize_snapshots(
        ranking.newest(read_typed_activity(spark, folder)), ACCOUNT_FEED_KEY
    )
    return serialized_df.select(*FEED_COLUMNS, "n_rows", "n_bytes", "cid")


def changed_snapshots(
    spark: SparkSession, folder: str, published_at: datetime = LAST_PUBLICATION
) -> DataFrame:
    """Diff snapshots against the last publication to identify those that need republishing."""
    changes = ranking.diff_snapshots(read_typed_activity(spark, folder), published_at)
    return changes.select(
        *FEED_COLUMNS, "change_kind", "n_added", "n_dropped", "n_kept"
    )
