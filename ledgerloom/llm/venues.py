"""Partition similarity join verification into tiles of bounded size, and prune most of them.

A candidate is a distinct set of ``shingles``, identified by ``set_key``, with its first ``doc_id``,
its ``n_copies`` and the buckets (``venues``) in which it may be compared with similar sets.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import find_connected_components
from ledgerloom.operators.costly import where_once
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import settled, spooled

_SHINGLES_PER_BLOCK = 400_000
# One random shuffle only links sets within each block. A second is needed to link the blocks.
_INITIAL_SHUFFLES = 2
_SHUFFLE_GROWTH_FACTOR = 4


def find_cores(
    candidates: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return the sets whose Jaccard similarity to their pivot is at least ``threshold``.

    A set's pivot is the first set in its largest bucket, provided that bucket has more than
    ``block_rows`` sets. ``core`` is the pivot's key and ``pivot_id`` is its document id.
    """
    memberships = candidates.select(
        "doc_id", "set_key", F.explode("venues").alias("venue")
    )
    pivot_struct = F.struct(
        F.col("doc_id").alias("pivot_id"), F.col("set_key").alias("core")
    )
    large_buckets = (
        memberships.groupBy("venue")
        .agg(F.count("*").alias("n_sets"), F.min(pivot_struct).alias("pivot"))
        .where(F.col("n_sets") > block_rows)
    )
    assignments = spooled(
        lookup(memberships, large_buckets, ["venue"], "inner")
        .groupBy("set_key")
        .agg(F.max(F.struct("n_sets", "pivot")).alias("largest"))
        .select("set_key", "largest.pivot.*")
    )
    pivots = candidates.select("set_key", "shingles").toDF("core", "pivot_shingles")
    pivots = pivots.join(assignments.select("core").distinct(), "core", "semi")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("pivot_shingles")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    pairs = lookup(candidates.join(assignments, "set_key"), pivots, ["core"], "inner")
    similar_pairs = where_once(pairs, is_similar)
    return settled(
        similar_pairs.select("doc_id", "set_key", "n_copies", "core", "pivot_id")
    )


def grow_cores(
    candidates: DataFrame,
    cores: DataFrame,
    block_rows: int,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge loosely connected clusters, whose sets match each other but no single pivot, into cores.

    In each round, buckets with many sets outside their largest core are shuffled into random blocks
    several times, and ``verify`` links each block's ``node`` ids to a ``parent``. Each connected
    component becomes one core. The number of shuffles grows every round but stays below half the
    number of tiles a set would otherwise be sent to, so a bucket with no matches costs less than
    twice as much.
    """
    n_shuffles = _INITIAL_SHUFFLES
    while True:
        memberships = _explode_candidate_buckets(candidates, cores)
        fragmented = spooled(
            _count_blocks_per_bucket(memberships, block_rows).where(
                F.col("n_outer") > 2 * n_shuffles
            )
        )
        if fragmented.isEmpty():
            return cores
        edges = settled(
            verify(_assign_random_tiles(memberships, fragmented, n_shuffles)).select(
                "node", "parent"
            )
        )
        cores = _build_component_cores(
            candidates, edges.union(cores.select("doc_id", "pivot_id"))
        )
        n_shuffles *= _SHUFFLE_GROWTH_FACTOR


def partition_into_tiles(
    candidates: DataFrame, cores: DataFrame, block_rows: int
) -> DataFrame:
    """Split buckets into blocks and replicate each set to its block's tiles (``low``, ``high``).

    ``core`` is null for sets outside any core, which can include pivots. The last blocks of a
    bucket are reserved for its largest core, and no tile pairs two of those blocks.
    """
    memberships = _explode_candidate_buckets(candidates, cores)
    set_hash = F.xxhash64("set_key")
    is_inner = F.col("core") == F.col("inner_core")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block = F.when(is_inner, n_outer + F.pmod(set_hash, n_inner)).otherwise(
        F.pmod(set_hash, n_outer)
    )
    n_tiles = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup(
            memberships,
            _count_blocks_per_bucket(memberships, block_rows),
            ["venue"],
            "inner",
        )
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("is_crowded", "inner_core", "n_outer", "n_inner", "other")
    )


def _explode_candidate_buckets(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    with_cores = candidates.join(cores.select("set_key", "core"), "set_key", "left")
    return with_cores.withColumn("venue", F.explode("venues"))


def _assign_random_tiles(
    memberships: DataFrame, buckets: DataFrame, n_shuffles: int
) -> DataFrame:
    """Assign sets to tiles of one random block each.

    Each row lists only its current bucket, so no pair is deferred to another bucket.
    """
    n_blocks = F.col("n_outer") + F.col("n_inner")
    block = F.col("deal") * n_blocks + F.pmod(
        F.xxhash64("set_key", "venue", "deal"), n_blocks
    )
    return (
        lookup(memberships.drop("venues"), buckets, ["venue"], "inner")
        .withColumn(
            "deal", F.explode(F.sequence(F.lit(n_shuffles), F.lit(2 * n_shuffles - 1)))
        )
        .withColumns({"low": block, "high": block, "venues": F.array("venue")})
        .drop("is_crowded", "inner_core", "n_outer", "n_inner", "deal")
    )


def _build_component_cores(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Build one core per connected component of ``edges``, with its smallest id as the pivot."""
    roots = find_connected_components(edges.where(F.col("node") > F.col("parent")))
    members = roots.union(roots.select("parent", "parent").distinct()).toDF(
        "doc_id", "pivot_id"
    )
    cores = lookup(
        candidates.select("doc_id", "set_key", "n_copies"), members, ["doc_id"], "inner"
    )
    return spooled(cores.withColumn("core", F.col("pivot_id")))


def _count_blocks_per_bucket(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Count the blocks inside and outside the largest core of each bucket with pairs to verify."""

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        return F.ceil(F.greatest(n_sets / block_rows, n_shingles / _SHINGLES_PER_BLOCK))

    size_cols = ("n_sets", "n_shingles")
    inner = [F.coalesce(F.col("inner")[name], F.lit(0)) for name in size_cols]
    outer = [
        F.col(name) - inner_size
        for name, inner_size in zip(size_cols, inner, strict=True)
    ]
    return (
        memberships.groupBy("venue", "core")
        .agg(
            F.count("*").alias("n_sets"), F.sum(F.size("shingles")).alias("n_shingles")
        )
        .groupBy("venue")
        .agg(
            *(F.sum(name).alias(name) for name in size_cols),
            F.max(F.when(F.isnotnull("core"), F.struct(*size_cols, "core"))).alias(
                "inner"
            ),
        )
        .where((F.col("n_sets") > 1) & (count_blocks(*outer) > 0))
        .select(
            "venue",
            F.col("inner")["core"].alias("inner_core"),
            count_blocks(*inner).alias("n_inner"),
            count_blocks(*outer).alias("n_outer"),
        )
    )
