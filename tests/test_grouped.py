"""Tests for the correctness and skew handling of the per-key operators."""

from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import grouped
from ledgerloom.session import ROWS_PER_SLICE_SETTING, temporary_settings
from tests.helpers import get_executed_plan, collect_sorted_rows

N_ROWS = 30_000
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have a null key and half of those tie on ``step``."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 499) AS key",
        "IF(id % 4 = 0, 0, hash(id) % 1000) AS step",
        "hash(id, 1) % 100 AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("rows_per_slice", ["100", "1000000"])
def test_running_aggregates_match_window_functions(spark, skewed, keys, rows_per_slice):
    aggregates = {
        "a": grouped.running_sum("value"),
        "b": grouped.running_max("id"),
        "c": grouped.running_min("id"),
    }
    window = Window.partitionBy(*keys).orderBy("step", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )
    with temporary_settings(spark, {ROWS_PER_SLICE_SETTING: rows_per_slice}):
        result_df = grouped.with_running_aggregates(
            skewed, keys, ["step", "id"], aggregates
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            expected_df.fillna(0, ["a"])
        )


def test_running_aggregates_scale_to_thousands_of_slices(spark, skewed):
    cluster_conf = {
        "spark.sql.shuffle.partitions": "2000",
        ROWS_PER_SLICE_SETTING: "10",
    }
    with temporary_settings(spark, cluster_conf):
        numbered_df = grouped.with_running_aggregates(
            skewed, [], ["id"], {"n": grouped.running_sum(F.lit(1))}
        )
        assert numbered_df.where("n = id").count() == N_ROWS


def test_running_aggregates_split_hot_key_across_partitions(spark, skewed):
    partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        ROWS_PER_SLICE_SETTING: "100",
    }
    with temporary_settings(spark, partition_conf | NO_COALESCING):
        result_df = grouped.with_running_aggregates(
            skewed, ["key"], ["step", "id"], {"a": grouped.running_max("id")}
        )
        partition_sizes = (
            result_df.groupBy(F.spark_partition_id()).agg(F.count("a")).collect()
        )
    assert max(size for _, size in partition_sizes) < N_ROWS / 8


@pytest.mark.parametrize(("keys", "n"), [(["key"], 3), (["key"], 2000), ([], 5)])
def test_top_n_matches_row_number_window(skewed, keys, n):
    order = [F.desc("step"), "id"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    expected_df = skewed.withColumn("rank", rank).where(F.col("rank") <= n)
    assert collect_sorted_rows(
        grouped.top_n(skewed, keys, order, n)
    ) == collect_sorted_rows(expected_df)


def test_top_n_applies_limit_before_shuffle(skewed):
    assert "3, Partial" in get_executed_plan(
        grouped.top_n(skewed, ["key"], ["step"], 3)
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        grouped.top_n(skewed, [], ["step"], 3)
    )


def test_lookup_against_aggregate_uses_skew_join_unlike_plain_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    counts_df = skewed.groupBy("key").count()
    with temporary_settings(spark, skew_join_conf):
        lookup_result_df = grouped.lookup(skewed, counts_df, ["key"])
        joined_df = skewed.join(counts_df, "key", "left")
        assert collect_sorted_rows(lookup_result_df) == collect_sorted_rows(joined_df)
        assert "skew=true" in get_executed_plan(lookup_result_df)
        assert "skew=true" not in get_executed_plan(joined_df)


def test_lookup_matches_int_and_long_join_keys(spark):
    int_key_df = spark.createDataFrame([(1, "found")], "id INT, word STRING")
    assert collect_sorted_rows(grouped.lookup(spark.range(2), int_key_df, ["id"])) == [
        (0, None),
        (1, "found"),
    ]


def test_exact_quantiles_use_nearest_rank_method(spark):
    counts_df = spark.createDataFrame(
        [("k", 10, 5), ("k", 20, 4), ("k", 30, 1)], ["key", "value", "n"]
    )
    fractions = {f"q{n}": Fraction(n, 100) for n in (1, 50, 51, 90, 91)}
    quantiles_df = grouped.compute_exact_quantiles(
        counts_df, ["key"], "value", "n", fractions
    )
    assert collect_sorted_rows(quantiles_df) == [("k", 10, 10, 20, 20, 30)]
