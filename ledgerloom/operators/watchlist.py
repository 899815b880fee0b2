"""Serve run requests from the archive instead of the live API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import (
    ACCOUNT_FEED_KEY,
    explode_by_side,
    build_placeholder_fields,
    union_batches,
)
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.session import get_shuffle_partitions

_BITS_PER_BIN_SIZE = 4
_RUNS_PER_SALT_BUCKET = 8


def select_requested(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the typed records from or to each run's account in its chain, feed and block range.

    Adds ``run_id`` and ``direction``, and sets ``account`` to the run's account.
    """
    return match_requests(mentions(records), runs)


def mentions(records: DataFrame) -> DataFrame:
    """Explode each typed record into a row per distinct address, with ``account`` and ``direction``."""
    is_self = F.col("address").eqNullSafe(F.col("other_address"))
    direction = F.when(is_self, "self").when(F.col("is_sender"), "out").otherwise("in")
    return (
        explode_by_side(records)
        .where(F.isnotnull("address") & (F.col("is_sender") | ~is_self))
        .withColumns({"account": F.col("address"), "direction": direction})
        .drop("address", "other_address", "is_sender")
    )


def match_requests(account_records: DataFrame, runs: DataFrame) -> DataFrame:
    """Range-join the output of ``mentions`` to the runs that request it, adding ``run_id``.

    Comparing every run of a busy account with all its records would be quadratic. Instead, each
    range uses a bin size close to its width and joins only the records in its one or two bins.
    When many runs share a bin, the join fans out, which adaptive query execution cannot predict.
    Records are therefore salted, with one bucket for every few runs in the largest bin, capped at
    the shuffle partition count. Requests are replicated to every bucket. Spark would broadcast
    them based on their size before replication, so a hint forces a sort-merge join.
    """
    width = F.col("end_block").cast("double") - F.col("start_block") + 1
    bin_bits = F.least(
        F.ceil(F.log2(width) / _BITS_PER_BIN_SIZE) * _BITS_PER_BIN_SIZE, F.lit(63)
    )
    requests = (
        filter_valid_addresses(runs, "account")
        .where(F.col("start_block") <= F.col("end_block"))
        .select(*ACCOUNT_FEED_KEY, "run_id", "start_block", "end_block")
        .withColumn("bin_bits", bin_bits.cast("int"))
        .withColumn(
            "bin",
            F.explode(F.sequence(_block_bin("start_block"), _block_bin("end_block"))),
        )
    )
    runs_per_bin = requests.groupBy(*ACCOUNT_FEED_KEY, "bin_bits", "bin").count()
    n_buckets_needed = F.ceil(F.max("count") / _RUNS_PER_SALT_BUCKET)
    n_salt_buckets = F.least(
        n_buckets_needed, F.lit(get_shuffle_partitions(runs.sparkSession))
    )
    bin_sizes = runs_per_bin.groupBy(*ACCOUNT_FEED_KEY, "bin_bits").agg(
        n_salt_buckets.alias("n_lanes")
    )
    binned_requests = (
        lookup(requests, bin_sizes, [*ACCOUNT_FEED_KEY, "bin_bits"], "inner")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)))
        .drop("n_lanes")
        .hint("merge")
    )

    binned_records = lookup(
        account_records, bin_sizes, ACCOUNT_FEED_KEY, "inner"
    ).withColumns(
        {
            "bin": _block_bin("block_number"),
            "lane": F.pmod(F.xxhash64("seq"), "n_lanes"),
        }
    )
    return (
        lookup(
            binned_records,
            binned_requests,
            [*ACCOUNT_FEED_KEY, "bin_bits", "bin", "lane"],
            "inner",
        )
        .where(F.col("block_number").between(F.col("start_block"), F.col("end_block")))
        .drop("bin_bits", "bin", "lane", "n_lanes", "start_block", "end_block")
    )


def _block_bin(block_col: str) -> Column:
    return F.call_function("shiftright", F.col(block_col), F.col("bin_bits"))


def fill_empty_feeds(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a flagged placeholder row for each requested account feed missing from ``raw``."""
    requested = filter_valid_addresses(runs, "account").groupBy(*ACCOUNT_FEED_KEY)
    requested = requested.agg(F.max("started_at").alias("started_at"))
    archived = (
        raw.withColumn("account", F.lower("account"))
        .select(*ACCOUNT_FEED_KEY)
        .distinct()
    )
    fields = build_placeholder_fields(F.col("started_at"))
    placeholders = requested.join(archived, list(ACCOUNT_FEED_KEY), "anti").select(
        *ACCOUNT_FEED_KEY,
        *(value.alias(name) for name, value in fields.items() if name in raw.columns),
        F.lit(True).alias("is_placeholder"),
    )
    return union_batches(raw.withColumn("is_placeholder", F.lit(False)), placeholders)
