"""Payment graph analysis per chain: connected components, fund tracing and PageRank."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import ACCOUNT_KEY, explode_by_side
from ledgerloom.operators.grouped import first_per_key, lookup
from ledgerloom.operators.traversal import compute_earliest_arrivals
from ledgerloom.session import rows_per_slice, get_shuffle_partitions
from ledgerloom.workspace import checkpoint_eagerly, spooled

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20

_EDGE_TYPE = "STRUCT<node: BIGINT, target: BIGINT>"


def _build_indexed_graph(
    payments: DataFrame, *edge_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each address a numeric ``node`` ID and return the nodes and edges.

    Iterative algorithms then shuffle 8 bytes per endpoint instead of an address and a chain ID.
    Payments with the same endpoints and ``edge_columns`` values are merged into one edge.
    """
    pair_counts = checkpoint_eagerly(
        payments.groupBy(
            "from_address", "to_address", "chain_id", *edge_columns
        ).count()
    )
    count = F.col("count")
    is_sender = F.col("is_sender")
    nodes = spooled(
        explode_by_side(pair_counts)
        .groupBy("address", "chain_id")
        .agg(
            F.sum(F.when(is_sender, count).otherwise(0)).alias("n_sent"),
            F.sum(F.when(~is_sender, count).otherwise(0)).alias("n_received"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    senders = nodes.withColumnRenamed("address", "from_address")
    receivers = nodes.select("address", "chain_id", "node").toDF(
        "to_address", "chain_id", "target"
    )
    edges = (
        pair_counts.transform(lookup, senders, ["from_address", "chain_id"], "inner")
        .transform(lookup, receivers, ["to_address", "chain_id"], "inner")
        .select("node", "target", "count", "n_sent", *edge_columns)
    )
    return nodes, spooled(edges)


def find_connected_components(payments: DataFrame) -> DataFrame:
    """Find the payment graph's connected components, each labelled with its smallest address.

    The graph is contracted until no edges remain: every node merges into a nearby one with a
    lower hash. Reseeding the hash shrinks the graph by a constant factor per iteration regardless
    of its diameter (see Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). A high-degree node's neighbours are only aggregated, never collected.
    """
    nodes, edges = _build_indexed_graph(payments)
    root_mappings = [nodes.withColumnRenamed("node", "head")]
    while not edges.isEmpty():
        root_mappings.append(_find_local_roots(edges, seed=len(root_mappings)))
        edges = spooled(_contract_edges(edges, root_mappings[-1]))

    members = checkpoint_eagerly(
        reduce(_compose_root_mappings, reversed(root_mappings))
    )
    components = members.groupBy("head").agg(
        F.min("address").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(members, components, ["head"]).select(
        "chain_id", "address", *components.columns[1:]
    )


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever hashes lower.

    Looking two hops ahead contracts a hub and all its leaves in a single iteration.
    """

    def seeded_hash(name: str) -> Column:
        return F.xxhash64(name, F.lit(seed))

    both_directions = F.array(
        F.struct("node", "target"), F.struct("target", "node").cast(_EDGE_TYPE)
    )
    min_neighbours = (
        edges.select(F.inline(both_directions))
        .groupBy("node")
        .agg(F.min_by("target", seeded_hash("target")))
    )
    min_neighbours = checkpoint_eagerly(min_neighbours)
    two_hop_paths = lookup(
        min_neighbours.toDF("node", "near"),
        min_neighbours.toDF("near", "far"),
        ["near"],
        "inner",
    )
    root = F.when(seeded_hash("near") < seeded_hash("far"), F.col("near")).otherwise(
        F.col("far")
    )
    return spooled(two_hop_paths.select("node", root.alias("head")))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    remapped = lookup(edges, roots, ["node"], "inner")
    remapped = lookup(remapped, roots.toDF("target", "other"), ["target"], "inner")
    return (
        remapped.where(F.col("head") != F.col("other"))
        .select(
            F.least("head", "other").alias("node"),
            F.greatest("head", "other").alias("target"),
        )
        .distinct()
    )


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup(
        earlier, later.select("node", "head").toDF("head", "final"), ["head"]
    )
    return joined.withColumn("head", F.coalesce("final", "head")).drop("final")


def find_most_active_accounts(records: DataFrame) -> DataFrame:
    """Return the account with the most activity records on each chain, as ``origin``."""
    counts = records.groupBy(*ACCOUNT_KEY).count()
    most_active = first_per_key(counts, ["chain_id"], [F.desc("count"), "account"])
    return most_active.select("chain_id", F.col("account").alias("origin"))


def fund_trails(payments: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the earliest time ether from a chain's single origin could have reached each address.

    Ether can only be forwarded at or after its arrival time.
    """
    origins = spooled(origins)
    nodes, edges = _build_indexed_graph(
        payments.withColumnRenamed("epoch_s", "time"), "time"
    )
    nodes = lookup(nodes, origins, ["chain_id"], "inner")
    is_origin = F.col("address") == F.col("origin")
    roots = spooled(nodes.where(is_origin).select("node"))
    direct_recipients = (
        lookup(edges, roots, ["node"], "semi")
        .select(F.col("target").alias("node"), F.lit(True).alias("is_direct"))
        .distinct()
    )
    return (
        compute_earliest_arrivals(roots, edges)
        .join(nodes.where(~is_origin), "node")
        .join(direct_recipients, "node", "left")
        .fillna(False, ["is_direct"])
        .select(
            "chain_id",
            "address",
            "origin",
            F.col("cost").alias("first_epoch_s"),
            "is_direct",
        )
    )


def compute_pagerank(
    payments: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Run PageRank per chain for exactly ``iterations`` iterations, weighted by payment count.

    Mass that an iteration does not propagate along an edge is redistributed uniformly over the
    chain. A score is therefore a weighted sum over k of the mass at the address after k hops from
    a uniform distribution. Each hop takes one join, and the chain-wide weights are applied once at
    the end, which saves an aggregation and two more joins per iteration.
    """
    nodes, edges = _build_indexed_graph(
        payments.where(F.col("from_address") != F.col("to_address"))
    )
    distributions = _propagate_mass(nodes, edges, iterations, damping)
    mass_by_hop = reduce(
        DataFrame.union,
        (
            distribution.withColumn("hops", F.lit(hops))
            for hops, distribution in enumerate(distributions)
        ),
    )
    scores = (
        lookup(
            mass_by_hop,
            spooled(_compute_hop_weights(mass_by_hop, iterations)),
            ["chain_id", "hops"],
            "inner",
        )
        .groupBy("node")
        .agg(F.sum(F.col("mass") * F.col("weight")).alias("score"))
    )
    return nodes.join(scores, "node").select(
        "chain_id", "address", "n_sent", "n_received", "score"
    )


def _propagate_mass(
    nodes: DataFrame, edges: DataFrame, hops: int, damping: float
) -> list[DataFrame]:
    """Return the ``mass`` distribution after 0, 1, ... ``hops`` hops, starting from 1 per node.

    The edges are partitioned, sorted and cached once, so each hop shuffles only the masses. To
    handle skew, a high-volume sender's edges are salted and its mass is replicated to every salt.
    """
    spark = nodes.sparkSession
    n_salts = F.ceil(F.col("n_sent") / rows_per_slice(spark)).cast("int")
    receivers = nodes.select(
        F.col("node").alias("target"), n_salts.alias("target_lanes")
    )
    n_partitions = min(
        get_shuffle_partitions(spark), 1 + edges.count() // rows_per_slice(spark)
    )
    weighted_edges = (
        lookup(edges, receivers, ["target"], "inner")
        .select(
            "node",
            F.pmod(F.hash("target"), n_salts).alias("lane"),
            "target",
            "target_lanes",
            (damping * F.col("count") / F.col("n_sent")).alias("share"),
        )
        .repartition(n_partitions, "node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    incoming_mass = F.sum(F.col("mass") * F.col("share"))
    distributions = [
        nodes.select(
            "node", "chain_id", n_salts.alias("n_lanes"), F.lit(1.0).alias("mass")
        )
    ]
    try:
        weighted_edges.count()
        for _ in range(hops):
            salted_masses = (
                distributions[-1].where("n_lanes > 0").withColumn("lane", salt)
            )
            contributions = weighted_edges.join(salted_masses, ["node", "lane"])
            next_distribution = contributions.groupBy(
                "target", "chain_id", "target_lanes"
            ).agg(incoming_mass)
            distributions.append(
                checkpoint_eagerly(next_distribution.toDF(*distributions[0].columns))
            )
    finally:
        weighted_edges.unpersist()
    return distributions


def _compute_hop_weights(mass_by_hop: DataFrame, iterations: int) -> DataFrame:
    """Compute, per chain, the mass redistributed to each address ``hops`` iterations ago.

    Scores sum to 1, so each iteration redistributes the mass that earlier distributions have lost.
    """
    totals = mass_by_hop.groupBy("chain_id", "hops").agg(F.sum("mass").alias("total"))
    chain_totals = totals.groupBy("chain_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hops", "total"))).alias("totals")
    )
    total_by_hop = F.col("totals")

    def redistribute_residual(weights: Column, _: Column) -> Column:
        retained_mass = F.transform(
            weights, lambda weight, hops: weight * total_by_hop[hops + 1]
        )
        residual = F.aggregate(
            F.array_compact(retained_mass), F.lit(1.0), lambda acc, x: acc - x
        )
        return F.concat(F.array(residual / total_by_hop[0]), weights)

    initial_weights = F.array().cast("array<double>")
    weights = F.aggregate(
        F.array_repeat(F.lit(0), iterations + 1), initial_weights, redistribute_residual
    )
    return chain_totals.select(
        "chain_id", F.posexplode(weights).alias("hops", "weight")
    )
