"""Approximate aggregates from fixed-size sketches, which merge without shuffling the input rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import date_to_periods, utc_date
from ledgerloom.operators.activity import explode_by_side
from ledgerloom.operators.costly import where_once
from ledgerloom.operators.grouped import in_fewer_tasks
from ledgerloom.operators.ledger import extract_payments

# 2^14 HyperLogLog buckets have a standard error of 0.8%.
_LOG2_BUCKETS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
# With this many counters, an address's count is off by at most 0.09% of all occurrences.
_TRACKED_ADDRESSES = 3000

DAY_KEY = ("chain_id", "day")
PERCENTILES = (25, 50, 90, 99)
HEAVY_HITTER_SHARE = 0.01
_SHARE_MARGIN = 0.001


def build_daily_address_sketches(df: DataFrame) -> DataFrame:
    """Count dated rows and build a HyperLogLog sketch of their addresses per chain and UTC day."""
    return (
        explode_by_side(where_once(df, F.col("is_dated")))
        .groupBy("chain_id", utc_date(F.col("ts")).alias("day"))
        .agg(
            F.count_if("is_sender").alias("n_rows"),
            F.hll_sketch_agg("address", _LOG2_BUCKETS).alias("sketch"),
        )
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into one per chain and day."""
    aggregates = (
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.groupBy(*DAY_KEY).agg(*aggregates)


def estimate_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per chain by day, by month and overall from daily sketches."""
    return (
        sketches.select("*", F.inline(date_to_periods(F.col("day"))))
        .groupBy("chain_id", "grain", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_addresses"),
        )
    )


def estimate_amount_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate payment amount percentiles per chain and feed. Each value is an observed amount."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        extract_payments(df)
        .groupBy("chain_id", "feed")
        .agg(
            F.count("*").alias("n_payments"),
            F.percentile_approx("value_eth", fractions, _QUANTILE_ACCURACY).alias(
                "value_eth"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)).cast("array<bigint>"))
    )
    return summary.select(
        "chain_id",
        "feed",
        "n_payments",
        F.inline(F.arrays_zip("percentile", "value_eth")),
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all addresses with at least ``min_share`` of their chain's address occurrences.

    Counts are estimates, so the threshold is slightly below ``min_share`` to avoid false negatives.
    """
    threshold = min_share - _SHARE_MARGIN
    if threshold < _SHARE_MARGIN:
        raise ValueError(
            f"The summary cannot resolve a share below {2 * _SHARE_MARGIN}."
        )
    top_k = F.call_function(
        "approx_top_k",
        F.col("address"),
        F.lit(ceil(1 / threshold)),
        F.lit(_TRACKED_ADDRESSES),
    )
    return (
        explode_by_side(df)
        .transform(in_fewer_tasks)
        .where(F.col("address").isNotNull())
        .groupBy("chain_id")
        .agg(F.count("*").alias("chain_mentions"), top_k.alias("top"))
        .select(
            "chain_id", F.inline("top").alias("address", "n_mentions"), "chain_mentions"
        )
        .where(F.col("n_mentions") >= F.col("chain_mentions") * threshold)
    )
