"""Replay paginated scans from stored activity API responses.

A scan reads pages in order from page 1. It skips retryable responses and stops at the first page
that fails, is empty, contains an API error or is short, or else at the run's page limit. The API
reports its own errors with HTTP 200, so without this replay a throttled scan looks complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.addresses import is_address
from ledgerloom.operators.activity import (
    ACCOUNT_FEED_KEY,
    build_placeholder_fields,
    union_batches,
)
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import (
    lookup,
    running_max,
    running_sum,
    top_n,
    with_running_aggregates,
)
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.schemas import get_record_keys
from ledgerloom.workspace import checkpoint_eagerly

HTTP_OK = 200
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 6

COMPLETE_OUTCOMES = ("short_page", "empty")
UNUSABLE_OUTCOMES = ("invalid_account", "failed")

PAGE_KEY = ("run_id", "page_no")
REPLY_KEY = (*PAGE_KEY, "attempt")
_BODY_KEYS = {"result": "result"}
_CORE_KEYS = get_record_keys(
    "block_number", "time_stamp", "tx_hash", "from_address", "to_address", "value_raw"
)


def classify_replies(api_pages: DataFrame) -> DataFrame:
    """Add ``n_listed``, the response's record count, and ``ending`` if it has no records.

    The typical body, an array of objects, is counted without copying the objects. Only other
    bodies go through a fallback parse.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    n_objects = F.array_size(
        strict_json.parse_object(body, _BODY_KEYS, "ARRAY<STRUCT<>>")["result"]
    )
    fallback = strict_json.parse_object(
        F.when(F.isnull("_n_objects"), body), _BODY_KEYS
    )
    stop_reason = (
        F.when(F.col("n_listed") > 0, None)
        .when(F.col("n_listed") == 0, "empty")
        .when(F.isnull("_unusual"), "failed")
        .when(F.isnull("_unusual.result"), "empty")
        .otherwise("api_error")
    )
    return (
        spread(api_pages)
        .withColumn("_n_objects", n_objects)
        .withColumn("_unusual", fallback)
        .withColumn(
            "n_listed",
            F.coalesce("_n_objects", strict_json.list_length(F.col("_unusual.result"))),
        )
        .withColumns(
            {"ending": stop_reason, "n_listed": F.coalesce("n_listed", F.lit(0))}
        )
        .drop("_n_objects", "_unusual")
    )


def get_reached_pages(runs: DataFrame, classified_replies: DataFrame) -> DataFrame:
    """Return one row per stored page reached by its run's scan.

    ``attempt`` identifies the response used, ``ending`` is set on the page that stops the scan,
    and ``records_before`` is the number of records on earlier pages.
    """
    replies = classified_replies.select(
        *REPLY_KEY, "http_status", "ending", "n_listed"
    ).distinct()
    attempts = top_n(replies, PAGE_KEY, ["attempt"], MAX_RETRIES + 1, "try_no")
    status = F.col("http_status")
    is_final = status.isNull() | ~status.isin(*RETRYABLE_STATUSES)
    final_replies = attempts.groupBy(*PAGE_KEY).agg(
        F.min(
            F.when(is_final, F.struct("try_no", "attempt", "ending", "n_listed"))
        ).alias("reply"),
        F.least(F.count("*"), F.lit(MAX_RETRIES)).alias("n_tries"),
    )

    limits = filter_valid_addresses(runs, "account").select(
        "run_id", "page_size", "max_pages"
    )
    short_page = F.when(F.col("reply.n_listed") < F.col("page_size"), "short_page")
    stop_reason = F.when(F.col("reply").isNull(), "failed").otherwise(
        F.coalesce("reply.ending", short_page)
    )
    pages = checkpoint_eagerly(
        lookup(final_replies, limits, ["run_id"], "inner")
        .where(F.col("page_no").between(1, F.col("max_pages")))
        .select(
            *PAGE_KEY,
            "reply.attempt",
            stop_reason.alias("ending"),
            F.coalesce("reply.n_listed", F.lit(0)).alias("n_listed"),
            F.coalesce(F.col("reply.try_no") - 1, "n_tries").alias("n_retries"),
        )
    )
    aggregates = {
        "full_pages_before": running_sum(F.isnull("ending").cast("int")),
        "records_before": running_sum("n_listed"),
    }
    return (
        with_running_aggregates(pages, ["run_id"], ["page_no"], aggregates)
        .where(F.col("full_pages_before") == F.col("page_no") - 1)
        .drop("full_pages_before")
    )


def find_affected_runs(
    new_replies: DataFrame, runs: DataFrame, reached_pages: DataFrame
) -> DataFrame:
    """Return the ``runs`` whose records may have changed because of ``new_replies``.

    ``reached_pages`` must already reflect ``new_replies``. A response has no effect if its page is
    past the end of the scan, or if another attempt is used for that page.
    """
    new_attempts = new_replies.select(*PAGE_KEY, F.col("attempt").alias("arrived"))
    affects_scan = F.isnull("attempt") | (F.col("attempt") == F.col("arrived"))
    affected_ids = (
        new_attempts.join(reached_pages, list(PAGE_KEY))
        .where(affects_scan)
        .select("run_id")
        .distinct()
    )
    return runs.join(affected_ids, "run_id", "semi")


def compute_scan_outcomes(runs: DataFrame, reached_pages: DataFrame) -> DataFrame:
    """Add each run's ``outcome`` (why its scan stopped) and its page, record and retry counts."""
    totals = reached_pages.groupBy("run_id").agg(
        F.max("ending").alias("_ending"),
        F.count_if(F.col("n_listed") > 0).alias("n_pages"),
        F.sum("n_listed").alias("n_records"),
        F.sum("n_retries").alias("n_retries"),
    )
    outcome = (
        F.when(~is_address(F.col("account")), "invalid_account")
        .when(F.col("_ending").isNotNull(), F.col("_ending"))
        .when(F.col("n_pages") >= F.col("max_pages"), "max_pages")
        .otherwise("failed")
    )
    has_failed = F.col("outcome") == "failed"
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, ["n_pages", "n_records", "n_retries"])
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(has_failed, 0).otherwise(F.col(name))
                for name in ("n_pages", "n_records")
            }
        )
        .drop("_ending")
    )


def replay(runs: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Compute scan outcomes directly from the stored responses."""
    return compute_scan_outcomes(
        runs, get_reached_pages(runs, classify_replies(api_pages))
    )


def extract_retained_records(
    api_pages: DataFrame, reached_pages: DataFrame, scans: DataFrame
) -> DataFrame:
    """Extract the raw records retained by ``scans``, numbered per run in ``position``.

    Core fields get their own columns, and ``record`` holds the full API object as JSON.
    """
    non_empty_runs = scans.where(F.col("n_records") > 0).select("run_id")
    retained_pages = lookup(
        reached_pages.where(F.col("n_listed") > 0), non_empty_runs, ["run_id"], "semi"
    )
    bodies = api_pages.where(F.col("http_status") == HTTP_OK).select(*REPLY_KEY, "body")
    raw_records = strict_json.parse_object(F.col("body"), _BODY_KEYS, "ARRAY<STRING>")[
        "result"
    ]
    element = F.col("element")
    return (
        bodies.dropDuplicates(list(REPLY_KEY))
        .join(retained_pages.select(*REPLY_KEY, "records_before"), list(REPLY_KEY))
        .select(
            "run_id",
            "records_before",
            F.posexplode(raw_records).alias("index", "element"),
        )
        .withColumn("fields", strict_json.as_object(element, _CORE_KEYS))
        .select(
            "run_id",
            (F.col("records_before") + F.col("index") + 1).alias("position"),
            *(
                strict_json.as_text(F.col(f"fields.{name}")).alias(name)
                for name in _CORE_KEYS
            ),
            strict_json.as_json(F.when(strict_json.is_object(element), element)).alias(
                "record"
            ),
        )
    )


def extract_scanned_records(
    runs: DataFrame, classified_replies: DataFrame, api_pages: DataFrame
) -> DataFrame:
    """Extract the retained records for callers that do not also need the scan outcomes."""
    reached_pages = get_reached_pages(runs, classified_replies)
    return extract_retained_records(
        api_pages, reached_pages, compute_scan_outcomes(runs, reached_pages)
    )


def with_placeholders(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Add a flagged placeholder, dated at the run's start, for each usable scan with no records."""
    fields = build_placeholder_fields(F.col("started_at"))
    record = F.struct(
        *(fields[name].alias(key) for name, key in get_record_keys(*fields).items())
    )
    needs_placeholder = ~F.col("outcome").isin(*UNUSABLE_OUTCOMES) & (
        F.col("n_records") == 0
    )
    placeholders = scans.where(needs_placeholder).select(
        "run_id",
        F.lit(1).alias("position"),
        *(fields[name].alias(name) for name in _CORE_KEYS),
        F.to_json(record).alias("record"),
        F.lit(True).alias("is_placeholder"),
    )
    return union_batches(
        records.withColumn("is_placeholder", F.lit(False)), placeholders
    )


def compute_block_coverage(scans: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent block ranges of complete scans per account feed."""
    start = F.col("start_block")
    prev_max_end = F.col("reach")
    ranges = checkpoint_eagerly(
        filter_valid_addresses(scans, "account")
        .where(
            F.col("outcome").isin(*COMPLETE_OUTCOMES) & (start <= F.col("end_block"))
        )
        .select(*ACCOUNT_FEED_KEY, "run_id", "start_block", "end_block", "started_at")
    )
    order_by = ["start_block", "run_id"]
    follows_gap = prev_max_end.isNull() | (start > F.try_add(prev_max_end, F.lit(1)))
    marked_ranges = with_running_aggregates(
        ranges, ACCOUNT_FEED_KEY, order_by, {"reach": running_max("end_block")}
    )
    marked_ranges = marked_ranges.withColumn("opens_at", F.when(follows_gap, start))
    return (
        with_running_aggregates(
            marked_ranges,
            ACCOUNT_FEED_KEY,
            order_by,
            {"opened_at": running_max("opens_at")},
            ranges,
        )
        .groupBy(
            *ACCOUNT_FEED_KEY, F.coalesce("opens_at", "opened_at").alias("from_block")
        )
        .agg(
            F.max("end_block").alias("to_block"),
            F.count("*").alias("n_runs"),
            F.max("started_at").alias("last_started_at"),
        )
    )
