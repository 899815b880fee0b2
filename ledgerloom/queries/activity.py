"""Queries that normalize, validate, filter and store the activity archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import cut_ether_text
from ledgerloom.operators import quality, records, watchlist
from ledgerloom.operators.activity import get_distinct_addresses, typed
from ledgerloom.plans import archive, indexed_archive
from ledgerloom.queries.inputs import ACCOUNT_COLUMNS, FEED_COLUMNS, read_typed_activity
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.workspace import new_temp_path

PARTY_COLUMNS = ("tx_hash", "from_address", "to_address")


def conform_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Cast activity rows to canonical types. Malformed numbers become 0 instead of failing."""
    time_columns = ("epoch_s", "ts", "is_dated")
    return read_typed_activity(spark, folder).select(
        "seq", *FEED_COLUMNS, *PARTY_COLUMNS, "block_number", *time_columns, "value_raw"
    )


def convert_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's amount as exact wei, numeric ether and a lossless ether string."""
    eth_exact = cut_ether_text(F.col("value_wei")).alias("eth_exact")
    return read_typed_activity(spark, folder).select(
        "seq", "value_wei", "value_eth", eth_exact, "is_parsed", "is_overflow"
    )


def gate_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each account feed's amounts for charting and report its first invalid value."""
    raw = read_table(spark, folder, "activity")
    return archive.check_amounts(raw, new_temp_path(spark, "amounts")).select(
        *FEED_COLUMNS,
        "n_rows",
        "n_missing",
        "n_bad",
        "first_bad_seq",
        "first_bad_value",
        "verdict"
    )


def activity_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, empty, valid and malformed values in the main fields, per chain and feed."""
    return quality.profile_fields(read_table(spark, folder, "activity"))


def select_watched_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Select the archived rows that match each run's request, without calling the API."""
    runs = read_table(spark, folder, "runs")
    selected = watchlist.select_requested(read_typed_activity(spark, folder), runs)
    return selected.select("run_id", "seq", "direction", "block_number")


def select_indexed_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive by address and block, then select each run's rows with their amounts."""
    runs, raw = read_tables(spark, folder, "runs", "activity")
    archive_path = new_temp_path(spark, "archive")
    indexed_archive.index_archive(raw, archive_path, ["address"])
    selected = indexed_archive.select_activity(archive_path, runs)
    return selected.select(
        "run_id", "seq", "direction", "block_number", "tx_hash", "value_wei"
    )


def fill_empty_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed rows, plus a flagged placeholder for each requested feed that is empty."""
    filled = typed(
        watchlist.fill_empty_feeds(*read_tables(spark, folder, "activity", "runs"))
    )
    numeric_columns = ("block_number", "epoch_s", "value_wei")
    return filled.select(
        *FEED_COLUMNS, "seq", *PARTY_COLUMNS, *numeric_columns, "is_placeholder"
    )


def distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct addresses in each account's records, with sender and receiver flags."""
    addresses = get_distinct_addresses(read_typed_activity(spark, folder))
    return addresses.select(*ACCOUNT_COLUMNS, "address", "is_sender", "is_receiver")


def store_activity_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed activity as Parquet and return summary statistics for the stored table."""
    raw = read_table(spark, folder, "activity")
    return quality.summarize_records(
        archive.store_parquet(raw, new_temp_path(spark, "parquet"))
    )


def export_activity_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed activity as JSON Lines and return the rows read back from the export."""
    raw = read_table(spark, folder, "activity")
    fields = ("tx_hash", "epoch_s", "ts", "value_raw", "value_wei", "token_symbol")
    call_data_length = F.length("call_data").cast("bigint").alias("call_data_length")
    exported = archive.export_json_lines(raw, new_temp_path(spark, "jsonl"))
    return exported.select("seq", *FEED_COLUMNS, *fields, call_data_length)


def merge_activity_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive into a stored table in batches and return each record's latest version."""
    raw = read_table(spark, folder, "activity")
    merged = archive.merge_archive(raw, new_temp_path(spark, "merge"))
    fields = (
        "tx_hash",
        "entry_no",
        "block_number",
        "epoch_s",
        "n_versions",
        "first_fetched_at",
    )
    return merged.select("seq", *FEED_COLUMNS, *fields)


def record_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions of records that changed between fetches, with validity intervals."""
    return records.build_change_history(read_typed_activity(spark, folder))


def nonce_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's nonce gaps, which indicate sent transactions missing from the archive."""
    gaps = records.find_nonce_gaps(read_typed_activity(spark, folder))
    return gaps.select(*ACCOUNT_COLUMNS, "first_missing", "last_missing", "n_missing")
