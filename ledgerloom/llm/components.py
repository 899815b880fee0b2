"""Connected components of a graph with integer node ids."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_groups
from ledgerloom.operators.grouped import lookup
from ledgerloom.session import rows_per_slice
from ledgerloom.workspace import spooled


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the minimum id in its component as its ``parent``.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration hash-partitions the
    edges by node into groups of bounded size, contracts each group's components into stars, and
    applies one step of pointer jumping, so even a chain of n edges converges in about log n
    iterations. Hub nodes do not skew the groups: they only appear as ``parent``, which is not the
    partition key.
    """
    edges_df = spooled(edges_df.select("node", "parent").distinct())
    n_groups = max(
        math.ceil(edges_df.count() / rows_per_slice(edges_df.sparkSession)), 1
    )
    for seed in count():
        group = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n_groups))
        bucketed_df = edges_df.withColumn("group", group)
        forest_df = spooled(
            map_groups(
                bucketed_df, ["group"], _contract_edges, "node BIGINT, parent BIGINT"
            )
        )
        unresolved_df = spooled(_find_unresolved_nodes(forest_df))
        if unresolved_df.isEmpty():
            return forest_df
        grandparents_df = lookup(
            forest_df, unresolved_df.toDF("parent", "elder"), ["parent"]
        )
        edges_df = grandparents_df.select(
            "node", F.coalesce("elder", "parent").alias("parent")
        )


def _find_unresolved_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the minimum parent of each node that has a parent and at least one other edge."""
    parents_df = forest_df.select(F.col("parent").alias("node"))
    return (
        forest_df.unionByName(parents_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("n_links"))
        .where(F.col("parent").isNotNull() & (F.col("n_links") > 1))
        .drop("n_links")
    )


def _contract_edges(group: pa.Table) -> Columns:
    nodes, parents = to_star_edges(group["node"].to_numpy(), group["parent"].to_numpy())
    return {"node": nodes, "parent": parents}


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract in-memory edges so that each non-root node points to its component's minimum id."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        edges = root[edges]
    is_child = root != np.arange(len(ids))
    return ids[is_child], ids[root[is_child]]
