"""Queries about runs: input address validation, scans and pipeline progress."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import scans
from ledgerloom.operators.activity import typed
from ledgerloom.operators.health import compute_daily_health
from ledgerloom.operators.ranking import newest
from ledgerloom.operators.validation import validate_address_fields
from ledgerloom.plans.all_stages import AllStages
from ledgerloom.plans.first_stages import ingest_and_chart
from ledgerloom.plans.indexed_archive import index_archive, replay_runs
from ledgerloom.plans.ingest import ingest, plan_catch_up, plan_scans
from ledgerloom.plans.report import RunTraces, report_runs
from ledgerloom.queries.inputs import FEED_COLUMNS
from ledgerloom.sources.stored import generate_batch_name
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.workspace import new_temp_path

PREVIEW_RECORDS = 10


def validate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each run's account, contract and recipient, reporting each field's first failure."""
    return validate_address_fields(read_table(spark, folder, "runs"))


def scan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each run's paginated scan ended, to expose silent truncation."""
    outcomes = scans.replay(*read_tables(spark, folder, "runs", "api_pages"))
    return outcomes.select("run_id", "outcome", "n_pages", "n_records", "n_retries")


def scan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return block ranges covered by complete scans per account feed, with the last scan time."""
    covered_ranges = scans.compute_block_coverage(
        scans.replay(*read_tables(spark, folder, "runs", "api_pages"))
    )
    return covered_ranges.select(
        *FEED_COLUMNS, "from_block", "to_block", "n_runs", "last_started_at"
    )


def plan_catch_up_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Plan backfill runs for blocks missed by failed, throttled or page-limited runs."""
    runs, api_pages = read_tables(spark, folder, "runs", "api_pages")
    missing_ranges = plan_catch_up(runs, api_pages, new_temp_path(spark, "catch-up"))
    return missing_ranges.select(
        *FEED_COLUMNS, "from_block", "to_block", "n_runs", "last_started_at"
    )


def ingest_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job on the stored API responses and return the typed records it wrote."""
    runs, api_pages = read_tables(spark, folder, "runs", "api_pages")
    return ingest(runs, api_pages, new_temp_path(spark, "ingest")).drop("ts", "record")


def preview_scanned_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ten records of each run's scan for a spot check before publishing."""
    runs, api_pages = read_tables(spark, folder, "runs", "api_pages")
    records = typed(
        scans.extract_scanned_records(
            runs, scans.classify_replies(api_pages), api_pages
        )
    )
    preview_df = newest(
        records.withColumnRenamed("position", "seq"), ["run_id"], PREVIEW_RECORDS
    )
    return preview_df.select(
        "run_id", "position", "block_number", "ts", "tx_hash", "value_wei"
    )


def ingest_convert_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, convert and chart each run via intermediate files and return its bar chart data."""
    runs, api_pages = read_tables(spark, folder, "runs", "api_pages")
    return ingest_and_chart(runs, api_pages, new_temp_path(spark, "stages"))


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest, snapshot, publish and mint preparation stages and return per-run status."""
    runs, api_pages = read_tables(spark, folder, "runs", "api_pages")
    return AllStages(
        runs, api_pages, new_temp_path(spark, "stages"), generate_batch_name()
    ).run()


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's record count, CID, contract, token, links and completed stages."""
    inputs = RunTraces(*read_tables(spark, folder, *RunTraces._fields))
    return report_runs(inputs, new_temp_path(spark, "report"))


def service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily HTTP failures for the activity API, each pinning provider and the RPC node."""
    return compute_daily_health(
        *read_tables(spark, folder, "api_pages", "upload_replies", "rpc_replies")
    )


def plan_scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Split each run's block range into requests sized to its page limit using archive counts."""
    return plan_scans(
        *read_tables(spark, folder, "runs", "activity"), new_temp_path(spark, "plan")
    )


def replay_runs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each run's point-in-time archive snapshot and count records missed by pagination."""
    runs, raw_df = read_tables(spark, folder, "runs", "activity")
    archive_path = new_temp_path(spark, "archive")
    index_archive(raw_df, archive_path, ["account"])
    return replay_runs(archive_path, runs, new_temp_path(spark, "replay"))
