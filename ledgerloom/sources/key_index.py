"""Look up a batch's keys in a large Parquet table without a full table scan.

Rows are sorted by key hash and written in small pages. Parquet records the min and max hash of each
page, and Spark skips pages through predicate pushdown. A lookup therefore reads one page per key
per commit, regardless of table size. Rows with the same key are sorted by a secondary column, so
range filters on that column skip pages in the same way.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import IN_FILTER_THRESHOLD_SETTING
from ledgerloom.sources.filesystem import get_max_input_bytes

KEY_HASH = "_hash_of_key"
# Disable dictionary encoding, since reading one page would load the column's entire dictionary.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.enable.dictionary": "false",
}

_MAX_IN_LISTS = 128
# Lookups beat a full scan if the table has about one page per key, or if there are very few keys.
_BYTES_PER_PROBE = 2**15
_SMALL_PROBE_COUNT = 16
_LARGE_TABLE_BYTES = 2**23


class Probe(NamedTuple):
    """A key hash to look up, with optional inclusive bounds on the secondary sort column."""

    key_hash: int
    low: int | None
    high: int | None


def collect_probes(
    table: DataFrame,
    keys: DataFrame,
    key_hash: Column,
    bounds: Sequence[Column | str] | None,
) -> list[Probe] | None:
    """Collect probes for ``keys``, or return None if there are so many that a scan is cheaper.

    Collection is capped at what fits in one filter: 16,384 probes with the recommended settings.
    Most keys in a batch are usually new, so for large tables the hash column is checked first.
    Only keys found there count toward the limit and require reading a page of the other columns.
    """
    spark = table.sparkSession
    n_bytes = get_max_input_bytes(table)
    limit = min(
        _MAX_IN_LISTS * _get_in_filter_threshold(spark),
        max(n_bytes // _BYTES_PER_PROBE, _SMALL_PROBE_COUNT),
    )

    def collect_if_within_limit(df: DataFrame) -> list[Probe] | None:
        rows = df.limit(limit + 1).collect()
        return sorted(map(Probe._make, rows)) if len(rows) <= limit else None

    low, high = bounds or [F.lit(None).cast("bigint")] * 2
    probes_df = keys.groupBy(key_hash.alias(KEY_HASH)).agg(F.min(low), F.max(high))
    probes = collect_if_within_limit(probes_df)
    is_cheap = n_bytes < _LARGE_TABLE_BYTES or (
        probes is not None and len(probes) <= _SMALL_PROBE_COUNT
    )
    if is_cheap or not table.where(F.isnull(KEY_HASH)).isEmpty():
        return probes
    candidates = (
        table
        if probes is None
        else table.where(build_probe_filter(spark, probes, ranged=None))
    )
    return collect_if_within_limit(
        candidates.select(KEY_HASH).join(probes_df, KEY_HASH).distinct()
    )


def build_probe_filter(
    spark: SparkSession, probes: Sequence[Probe], ranged: str | None
) -> Column:
    """Build a filter for a superset of the probed rows, applying bounds to the ``ranged`` column.

    Rows written without a hash cannot be pruned and always match.
    """
    has_ranges = ranged and any(probe.low is not None for probe in probes)
    in_list_size = (
        ceil(len(probes) / _MAX_IN_LISTS)
        if has_ranges
        else _get_in_filter_threshold(spark)
    )
    predicate = (
        _build_binary_search_predicate(probes, in_list_size, ranged)
        if probes
        else "false"
    )
    return F.expr(f"{predicate} OR {KEY_HASH} IS NULL")


def _get_in_filter_threshold(spark: SparkSession) -> int:
    """Return the IN list size above which Parquet prunes pages only by the list's min and max."""
    return max(int(spark.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1)


def _build_binary_search_predicate(
    probes: Sequence[Probe], in_list_size: int, ranged: str | None
) -> str:
    """Build a binary search over short IN lists, so each row is tested against only one list."""
    if len(probes) > in_list_size:
        mid = len(probes) // 2
        left, right = (
            _build_binary_search_predicate(p, in_list_size, ranged)
            for p in (probes[:mid], probes[mid:])
        )
        pivot = probes[mid].key_hash
        return (
            f"({KEY_HASH} < {pivot}L AND {left} OR {KEY_HASH} >= {pivot}L AND {right})"
        )
    hashes, lows, highs = zip(*probes, strict=True)
    in_clause = f"{KEY_HASH} IN ({', '.join(f'{value}L' for value in hashes)})"
    if not ranged or None in lows or None in highs:
        return in_clause
    return (
        f"({in_clause} AND `{ranged}` >= {min(lows)}L AND `{ranged}` <= {max(highs)}L)"
    )
