"""Queries over the runs' export folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import export_lines, summaries
from ledgerloom.operators.batches import compute_batch_boundaries, split_by_time
from ledgerloom.operators.export_files import select_export_files
from ledgerloom.plans import backfill, chart, exports
from ledgerloom.plans.convert import convert
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import new_temp_path

EXPORT_BATCHES = 3


def _read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def _read_data_files(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines.select_data_files(_read_export_files(spark, folder))


def read_export_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file as JSON Lines, a single JSON document, unreadable or ignored."""
    inspected = exports.inspect_folders(_read_export_files(spark, folder))
    return inspected.select(
        "file_id", "run_id", "file_name", "file_format", "n_records", "folder_ok"
    )


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each non-blank line in the data files and quarantine invalid lines."""
    lines = exports.load_lines(
        _read_export_files(spark, folder), new_temp_path(spark, "lines"), ["tx_hash"]
    )
    return lines.select("file_id", "line_no", "run_id", "line_status", "tx_hash")


def count_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's lines, line feeds, non-blank lines and records; find its first bad line."""
    return export_lines.count_lines(_read_export_files(spark, folder))


def preview_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data file's line count and the records in its first five lines."""
    return export_lines.build_previews(_read_data_files(spark, folder))


def display_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Format exported records for dashboard display, with ether to six decimal places."""
    formatted = summaries.to_display_records(_read_data_files(spark, folder))
    return formatted.select("file_id", "line_no", *summaries.DISPLAY_COLUMNS)


def export_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift in the exports: fields, their JSON types and when they first appear."""
    return export_lines.field_types(_read_data_files(spark, folder))


def union_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the archive and all readable export files into one raw table for a backfill."""
    fields = ("tx_hash", "time_stamp", "value_raw", "nonce", "token_id", "token_symbol")
    combined = exports.backfill(
        read_table(spark, folder, "activity"), _read_export_files(spark, folder), fields
    )
    return combined.drop("other_fields")


def convert_exports_to_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Run the convert job and return its snapshots: the latest 200 records per folder."""
    return convert(
        _read_export_files(spark, folder), new_temp_path(spark, "convert")
    ).drop("record")


def chart_top_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chart job without rendering and return each run's ten largest transfers."""
    return chart.chart(_read_export_files(spark, folder), new_temp_path(spark, "chart"))


def audit_run_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each export covers only its run's account and block range, with no duplicates."""
    runs = read_table(spark, folder, "runs")
    return exports.audit(
        _read_export_files(spark, folder), runs, new_temp_path(spark, "audit")
    )


def live_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each export for the dashboard: five sample rows, their addresses, latest block."""
    return exports.summarise(
        _read_export_files(spark, folder), new_temp_path(spark, "summary")
    ).select(
        "run_id",
        "metrics.sample_size",
        "metrics.unique_addresses",
        F.array_join("addresses", ",").alias("addresses"),
        "metrics.latest_block",
        "metrics.data_file",
        F.array_join("transactions.tx_hash", ",").alias("hashes"),
        F.array_join("transactions.value_eth", ",").alias("amounts"),
    )


def backfill_growing_store(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive and exports in batches, re-export, and return each record's fields."""
    output = new_temp_path(spark, "backfill")
    store_path = f"{output}/store"
    files = _read_export_files(spark, folder)
    backfill.load_archive(read_table(spark, folder, "activity"), store_path)
    boundaries = compute_batch_boundaries(files, "written_at", EXPORT_BATCHES)
    for batch in split_by_time(select_export_files(files), "written_at", boundaries):
        backfill.load_exports(batch, store_path)
    return backfill.describe_lines(backfill.export_store(spark, store_path, output))
