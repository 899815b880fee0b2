"""Ingest job that loads each run's account feed and writes typed records as JSON Lines."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators import scans
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, normalize_records, typed
from ledgerloom.operators.catch_up import find_missed_ranges
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.ranking import MAX_PAGES, PAGE_SIZE
from ledgerloom.operators.request_planning import plan_requests, with_unplannable_reason
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.activity_api import ActivityApi, fetch_pages
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.remote import RateLimit
from ledgerloom.sources.stored import (
    StoredTable,
    generate_batch_name,
    replace_table,
    upsert_table,
)
from ledgerloom.workspace import spooled

PageSource = DataFrame | Callable[[DataFrame], DataFrame]

RECORD_SCHEMA = """
    run_id BIGINT, position BIGINT, block_number BIGINT, epoch_s BIGINT, ts TIMESTAMP,
    tx_hash STRING, from_address STRING, to_address STRING, value_wei STRING, value_eth DOUBLE,
    is_placeholder BOOLEAN, record STRING
"""
_SCAN_SCHEMA = """
    run_id BIGINT, started_at TIMESTAMP, account STRING, is_complete BOOLEAN, outcome STRING,
    n_pages BIGINT, n_records BIGINT, n_retries BIGINT
"""
RUN_LAYOUT = Layout(
    "json",
    shard_by=["run_id"],
    sort_by=["run_id", "position"],
    spread="record",
    aliases=[("blockNumber", "block_number"), ("timeStamp", "epoch_s")],
)


def open_records_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of typed records, flattened alongside the original API fields.

    Use ``find`` to read a single run's records.
    """
    return StoredTable(
        spark, f"{output}/records", RECORD_SCHEMA, ["run_id"], RUN_LAYOUT
    )


def open_scans_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of per-run scan outcomes. Records may be missing unless ``is_complete``."""
    return StoredTable(spark, f"{output}/scans", _SCAN_SCHEMA, ["run_id"])


def ingest(
    runs: DataFrame, pages: PageSource, output: str, batch: str | None = None
) -> DataFrame:
    """Scan the runs, then write and return their typed records.

    ``pages`` is either a table of stored API responses or a function, such as ``fetch_activity``,
    that takes the runs with a valid account and returns their responses. Existing output for these
    runs is replaced; other runs are unaffected. The ``scans`` table reports which scans were
    invalid, failed or truncated, and why.
    """
    batch = batch or generate_batch_name()
    api_pages = (
        pages
        if isinstance(pages, DataFrame)
        else pages(filter_valid_addresses(runs, "account"))
    )
    reached_pages = scans.get_reached_pages(runs, scans.classify_replies(api_pages))
    outcomes = scans.compute_scan_outcomes(runs, reached_pages)
    is_complete = F.col("outcome").isin(*scans.COMPLETE_OUTCOMES)
    scans_table = open_scans_table(runs.sparkSession, output)
    scans_table.upsert(outcomes.withColumn("is_complete", is_complete), batch)
    outcomes = scans_table.read_batch(batch)

    records = scans.with_placeholders(
        scans.extract_retained_records(api_pages, reached_pages, outcomes), outcomes
    )
    records_table = open_records_table(runs.sparkSession, output)
    records_table.upsert(typed(records), batch, clearing=runs)
    return records_table.read_batch(batch)


def fetch_activity(
    runs: DataFrame,
    api: ActivityApi,
    output: str,
    limit: RateLimit | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Fetch the runs' pages from the live API into ``api_pages`` and return the stored responses."""
    responses = fetch_pages(runs, api, limit)
    return upsert_table(
        responses, f"{output}/api_pages", ["run_id"], clearing=runs, batch=batch
    )


def requests_to_runs(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert requests for an account feed and block range to runs, preserving ``extra_columns``.

    Missing columns default to the current time and the standard pagination options. The default
    run id is deterministic, so re-ingesting a request replaces its previous records.
    """
    defaults = {
        "run_id": _hash_id(*ACCOUNT_FEED_KEY, "start_block", "end_block"),
        "started_at": datetime.now(UTC),
        "sort_order": "asc",
        "page_size": PAGE_SIZE,
        "max_pages": MAX_PAGES,
    }
    missing_columns = {
        name: F.lit(defaults[name]) for name in defaults if name not in requests.columns
    }
    fields = [
        *StructType.fromDDL(TABLE_SCHEMAS["runs"]),
        *(requests.schema[name] for name in extra_columns),
    ]
    return requests.withColumns(missing_columns).to(StructType(fields))


def _hash_id(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def create_single_run(
    spark: SparkSession,
    account: str,
    chain_id: int,
    feed: str,
    start_block: int,
    end_block: int,
    **options: object,
) -> DataFrame:
    """Create a one-row runs table for an account feed. ``options`` sets additional columns."""
    schema = "account STRING, chain_id BIGINT, feed STRING, start_block BIGINT, end_block BIGINT"
    request = spark.createDataFrame(
        [(account, chain_id, feed, start_block, end_block)], schema
    )
    overrides = {
        name: F.lit(value) for name, value in options.items() if value is not None
    }
    return requests_to_runs(request.coalesce(1).withColumns(overrides))


def plan_scans(runs: DataFrame, raw: DataFrame, output: str) -> DataFrame:
    """Split runs into requests that fit their page limits, estimating sizes from raw activity.

    Overwrites ``planned_runs``, which can be passed directly to ``ingest``. Each planned run
    inherits the pagination options of its parent run (``part_of``). ``oversized_blocks`` lists
    blocks too large for one request, and ``unplanned_runs`` records why a run could not be planned.
    """
    unplannable = with_unplannable_reason(runs).select("run_id", "reason").dropna()
    replace_table(unplannable, f"{output}/unplanned_runs")
    plan = spooled(plan_requests(runs, normalize_records(raw)))

    options = runs.select(
        "run_id", *ACCOUNT_FEED_KEY, "sort_order", "page_size", "max_pages"
    )
    requests = lookup(plan, options, ["run_id"], "inner")
    oversized = requests.where("is_oversized").withColumnRenamed(
        "from_block", "block_number"
    )
    oversized = oversized.select(
        "run_id", *ACCOUNT_FEED_KEY, "block_number", "n_expected"
    )
    replace_table(oversized, f"{output}/oversized_blocks")
    renames = {
        "run_id": "part_of",
        "from_block": "start_block",
        "to_block": "end_block",
    }
    requests = requests.withColumnsRenamed(renames).withColumn(
        "run_id", _hash_id(*renames.values())
    )
    replace_table(
        requests_to_runs(requests, "part_of", "request_no"), f"{output}/planned_runs"
    )
    return plan


def plan_catch_up(runs: DataFrame, api_pages: DataFrame, output: str) -> DataFrame:
    """Return the block ranges that scans did not fetch, and write runs for them.

    Overwrites ``catch_up_runs``, which can be passed directly to ``ingest``.
    """
    reached_pages = scans.get_reached_pages(runs, scans.classify_replies(api_pages))
    outcomes = spooled(scans.compute_scan_outcomes(runs, reached_pages))
    incomplete = outcomes.where(~F.col("outcome").isin(*scans.COMPLETE_OUTCOMES))
    records = normalize_records(
        scans.extract_retained_records(api_pages, reached_pages, incomplete)
    )
    missed_ranges = spooled(find_missed_ranges(outcomes, records))
    requests = missed_ranges.withColumnsRenamed(
        {"from_block": "start_block", "to_block": "end_block"}
    )
    replace_table(requests_to_runs(requests), f"{output}/catch_up_runs")
    return missed_ranges
