"""Directed graph traversal over paths of any length.

Edges are rows of ``node`` and ``target``; a node may be of any type, including a struct. Each
iteration expands only the frontier: the nodes whose cost just improved. A search that has not
converged after a few iterations is probably on a long chain, so it adds pointer jumping: each node
keeps a shortcut from an ancestor, whose length doubles every iteration. A chain of n edges then
takes about log n iterations instead of n. The edges are read twice, so materialize them first.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.grouped import lookup
from ledgerloom.session import rows_per_slice, get_shuffle_partitions
from ledgerloom.workspace import spooled

_STEPS_BEFORE_SHORTCUTS = 12
_MERGE_INTERVAL_STEPS = 10


class _CostRule(NamedTuple):
    """Cost functions: ``follow`` propagates a cost along an edge, and ``join`` composes two edges.

    Both return null if the edge cannot be traversed.
    """

    follow: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def compute_min_hops(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node reachable from ``roots``, with its minimum hop count as ``cost``."""
    hop_cost = F.lit(1).cast("bigint")
    rule = _CostRule(follow=F.try_add, join=F.try_add)
    return _find_min_costs(
        roots.withColumn("cost", hop_cost - 1), links.withColumn("link", hop_cost), rule
    )


def compute_earliest_arrivals(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable node, with its earliest arrival time as ``cost``.

    Edge ``time`` must be positive, and only paths with non-decreasing times are followed.
    """

    def make_edge(departure: Column, arrival: Column) -> Column:
        return F.struct(arrival.alias("arrives"), departure.alias("leaves"))

    def follow_edge(arrival: Column, edge: Column) -> Column:
        return F.when(arrival <= edge["leaves"], edge["arrives"])

    def compose_edges(first: Column, second: Column) -> Column:
        connects = first["arrives"] <= second["leaves"]
        return F.when(connects, make_edge(first["leaves"], second["arrives"]))

    timed_edges = links.withColumn("link", make_edge(F.col("time"), F.col("time")))
    return _find_min_costs(
        roots.withColumn("cost", F.lit(0).cast("bigint")),
        timed_edges,
        _CostRule(follow_edge, compose_edges),
    )


def _find_min_costs(roots: DataFrame, links: DataFrame, rule: _CostRule) -> DataFrame:
    links = links.select("node", "target", "link")
    visited = frontier = spooled(roots.select("node", "cost").distinct())
    shortcuts = _min_cost_incoming_edges(links)
    n_visited = visited.count()
    with _prepartitioned_edge_join(links) as join_edges:
        for step in count(1):
            candidates = _candidate_costs(join_edges(frontier), rule)
            if step > _STEPS_BEFORE_SHORTCUTS:
                shortcuts = _double_shortcuts(shortcuts, rule)
                candidates = candidates.union(
                    _candidate_costs(
                        lookup(shortcuts, visited, ["node"], "inner"), rule
                    )
                )
            frontier = spooled(_filter_improved_costs(visited, n_visited, candidates))
            if not (n_improved := frontier.count()):
                return _min_cost_per_node(visited)
            visited, n_visited = visited.union(frontier), n_visited + n_improved
            if step % _MERGE_INTERVAL_STEPS == 0:
                visited = spooled(_min_cost_per_node(visited))


@contextmanager
def _prepartitioned_edge_join(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition, sort and cache the edges once, and yield a function that joins a frontier to them.

    Each join then shuffles only the frontier. To limit skew, the edges of high-degree nodes are
    salted, and their frontier rows are replicated to every salt bucket.
    """
    spark = links.sparkSession
    n_edges = links.count()
    rows_per_bucket = rows_per_slice(spark)
    bucket_counts = links.groupBy("node").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("n_lanes")
    )
    skewed_nodes = (
        spooled(bucket_counts.where(F.col("n_lanes") > 1))
        if n_edges > rows_per_bucket
        else None
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if skewed_nodes is None:
            return df
        with_bucket_counts = lookup(df, skewed_nodes, ["node"]).fillna(1, ["n_lanes"])
        return with_bucket_counts.withColumn("lane", salt).drop("n_lanes")

    join_keys = ["node"] if skewed_nodes is None else ["node", "lane"]
    partitioned_edges = (
        add_salt(links, F.pmod(F.hash("target", "link"), "n_lanes"))
        .repartition(
            min(get_shuffle_partitions(spark), 1 + n_edges // rows_per_bucket),
            *join_keys,
        )
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    try:
        partitioned_edges.count()
        yield lambda frontier: partitioned_edges.join(
            add_salt(frontier, all_salts), join_keys
        )
    finally:
        partitioned_edges.unpersist()


def _candidate_costs(edges: DataFrame, rule: _CostRule) -> DataFrame:
    candidate_cost = rule.follow(F.col("cost"), F.col("link"))
    return edges.select(
        F.col("target").alias("node"), candidate_cost.alias("offer")
    ).dropna()


def _filter_improved_costs(
    visited: DataFrame, n_visited: int, candidates: DataFrame
) -> DataFrame:
    """Return the best candidate cost for each node that is new or improves on its known cost.

    A large visited set is filtered to the candidate nodes before aggregating.
    """
    if n_visited > rows_per_slice(visited.sparkSession):
        candidates = spooled(
            candidates.groupBy("node").agg(F.min("offer").alias("offer"))
        )
        visited = visited.join(candidates, "node", "semi")
    return (
        visited.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("cost").alias("known"), F.min("offer").alias("cost"))
        .where(F.isnull("known") | (F.col("cost") < F.col("known")))
        .drop("known")
    )


def _min_cost_per_node(visited: DataFrame) -> DataFrame:
    return visited.groupBy("node").agg(F.min("cost").alias("cost"))


def _min_cost_incoming_edges(links: DataFrame) -> DataFrame:
    non_loop_edges = links.where(F.col("node") != F.col("target"))
    min_edges = non_loop_edges.groupBy("target").agg(
        F.min(F.struct("link", "node")).alias("first")
    )
    return min_edges.select("first.node", "target", "first.link")


def _double_shortcuts(shortcuts: DataFrame, rule: _CostRule) -> DataFrame:
    """Run one pointer-jumping step: compose each shortcut with the one ending at its source."""
    predecessors = shortcuts.select(
        F.col("target").alias("node"),
        F.col("node").alias("origin"),
        F.col("link").alias("lead"),
    )
    composed = rule.join(F.col("lead"), F.col("link"))
    extended = lookup(shortcuts, predecessors, ["node"]).select(
        F.when(composed.isNull(), F.col("node"))
        .otherwise(F.col("origin"))
        .alias("node"),
        "target",
        F.coalesce(composed, "link").alias("link"),
    )
    return spooled(extended)
