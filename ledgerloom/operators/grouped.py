"""Skew-tolerant per-key operators that scale even when one key has a third of all rows.

Every ranking, running total and many-to-one join in the library goes through this module.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.session import rows_per_slice, get_shuffle_partitions
from ledgerloom.workspace import spooled

SortOrder = Sequence[Column | str]

_RANKING_SALT_BUCKETS = 256
_SLICES_PER_PARTITION = 4
_TASKS_PER_CORE = 4


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution split skewed keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle, which is not the
    case for a ``table`` just aggregated by the join key. Also joining on the key's hash forces a
    shuffle on each side, and lets the sort-merge join compare a single long before any strings.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in on))
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def in_fewer_tasks(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to a few partitions per core, without a shuffle.

    When one task has to merge partial results from all the others, this makes the number of
    results scale with cluster size rather than data size.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return rows.coalesce(max(get_shuffle_partitions(spark), _TASKS_PER_CORE * cores))


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key (or overall), with a 1-based rank in ``rank_col``.

    Each task keeps only its local top ``n`` per key before the shuffle, so a hot key costs ``n``
    rows per task regardless of its size. If that is still too many, or ``n`` exceeds Spark's
    window group limit threshold, rows are first ranked within salted buckets.
    """
    spark = rows.sparkSession
    group_limit_threshold = int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not keys:
        rows = in_fewer_tasks(rows).orderBy(*order).limit(n)
    elif n > group_limit_threshold or n * get_shuffle_partitions(
        spark
    ) > rows_per_slice(spark):
        salted = rows.withColumn(
            "_lane", F.spark_partition_id() % _RANKING_SALT_BUCKETS
        )
        rows = _filter_by_rank(salted, [*keys, "_lane"], order, n, "_place").drop(
            "_lane", "_place"
        )
    return _filter_by_rank(rows, keys, order, n, rank_col).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def _filter_by_rank(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n(rows, keys, order, 1, "_first").drop("_first")


def with_ordered_id(rows: DataFrame, order: SortOrder, id_col: str) -> DataFrame:
    """Add unique, non-consecutive ids that increase with ``order``, and materialize the result."""
    return spooled(
        rows.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
    )


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to combine two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0)), value
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(F.max, F.greatest, value)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over preceding rows, which is null if there are none."""
    return RunningAggregate(F.min, F.least, value)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
    sample_source: DataFrame | None = None,
    needed_below: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows with the same key.

    ``order`` must consist of ascending, non-null integers that are unique within a key. Large keys
    are range-partitioned by it into slices. Each slice is aggregated independently and then
    combined with the totals of the preceding slices, so the rows are shuffled once and no key has
    to fit in a single task.

    Sampling the slice boundaries evaluates ``rows`` eagerly. Checkpoint expensive inputs, or pass
    a cheaper table with similar keys and order as ``sample_source``. Callers that only need rows
    where an increasing aggregate is below an upper bound can pass that bound in ``needed_below``.
    Slices that start at or above it are then pruned before the shuffle.
    """
    key = F.struct(*keys or [F.lit(0)])
    sort_key = F.array(F.xxhash64(key), *order)
    boundaries = _sample_range_boundaries(
        rows if sample_source is None else sample_source, sort_key
    )
    if not boundaries:
        window = _preceding_rows_window(keys, order)
        return rows.withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), F.lit(None))
                for name, agg in aggregates.items()
            }
        )

    is_split = _is_split_key(boundaries)
    sliced = rows.withColumn("_key", key)
    sliced = sliced.withColumn(
        "_slice", F.when(is_split, _slice_index(sort_key, boundaries))
    )
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    slice_window = _preceding_rows_window(["_key"], ["_slice"])
    totals = (
        sliced.where(is_split)
        .groupBy("_key", "_slice")
        .agg(
            *(
                agg.aggregate(agg.value).alias(carry_cols[name])
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: agg.aggregate(carry_cols[name]).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
    )
    window = _preceding_rows_window([*keys, "_slice"], order)
    # Safe to broadcast: only split keys have totals, with at most two rows per boundary, and the
    # number of boundaries is capped.
    sliced = sliced.join(F.broadcast(totals), ["_key", "_slice"], "left")
    for name, bound in (needed_below or {}).items():
        sliced = sliced.where(
            F.isnull(carry_cols[name]) | (F.col(carry_cols[name]) < bound)
        )
    running_cols = {
        name: agg.combine(
            agg.aggregate(agg.value).over(window), F.col(carry_cols[name])
        )
        for name, agg in aggregates.items()
    }
    return sliced.withColumns(running_cols).drop("_key", "_slice", *carry_cols.values())


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_range_boundaries(rows: DataFrame, sort_key: Column) -> list[list[int]]:
    """Sample a few boundaries per shuffle partition. The choice does not affect the results."""
    spark = rows.sparkSession
    n_rows = rows.count()
    if n_rows <= rows_per_slice(spark):
        return []
    sample_size = _SLICES_PER_PARTITION * min(
        get_shuffle_partitions(spark), n_rows // rows_per_slice(spark)
    )
    sample = (
        rows.sample(min(sample_size / n_rows, 1.0), seed=0).select(sort_key).distinct()
    )
    return sorted(row[0] for row in sample.limit(2 * sample_size).collect())


def _is_split_key(boundaries: list[list[int]]) -> Column:
    key_hashes = sorted({boundary[0] for boundary in boundaries})
    return F.expr(f"xxhash64(_key) IN ({', '.join(map(str, key_hashes))})")


def _slice_index(sort_key: Column, boundaries: list[list[int]]) -> Column:
    """Count the boundaries up to ``sort_key`` by binary search, with constant generated code size."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "ARRAY<ARRAY<BIGINT>>")
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def bisect(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(boundary_array, index + step) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return F.get(F.transform(F.array(sort_key), bisect), 0)


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Return, per key, the value at rank ceil(n * fraction) among its n values sorted ascending.

    ``histogram`` has one row per key and integer ``value_col``, with its frequency in ``count_col``.
    """
    totals = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    cumulative = lookup(
        with_running_aggregates(
            histogram, keys, [value_col], {"_below": running_sum(count_col)}
        ),
        totals,
        keys,
    )

    def quantile(fraction: Fraction) -> Column:
        within_rank = (
            F.col("_below") * fraction.denominator
            < F.col("_total") * fraction.numerator
        )
        return F.max(F.when(within_rank, F.col(value_col)))

    return cumulative.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in fractions.items())
    )
