"""Deduplicate embeddings using an exact cosine similarity self-join and connected components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_groups, map_rows_to_struct
from ledgerloom.llm.components import find_connected_components, to_star_edges
from ledgerloom.llm.pivots import (
    Districts,
    group_by_length,
    choose_pivots,
    place,
    l2_normalize,
)
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.workspace import settled, spooled

_BLOCK = ["block", "length"]
_ROUTE = "block BIGINT, core BIGINT, visits ARRAY<BIGINT>"
_LINKED = "row_id BIGINT, node BIGINT, parent BIGINT, n_links BIGINT"

_SAMPLE_PER_PIVOT = 4
_GUESTS_PER_HOST = 4
_SMALLEST_BLOCK = 256
# Limits on the number of scalar values in the sample, a block, and one similarity matrix.
_SAMPLE_VALUES = 2**22
_BLOCK_VALUES = 2**20
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings for the self-join. They do not affect the result.

    Attributes:
        cell_rows: Target number of vectors per pivot, subject to ``max_pivots``.
        max_pivots: Maximum number of pivots. Limits the driver-side sample and the broadcast size.
        block_rows: Number of vectors a task compares with replicas from other blocks. Reduced for
            high-dimensional vectors, or if there would be fewer tiles than shuffle partitions.
    """

    cell_rows: int = 256
    max_pivots: int = 4096
    block_rows: int = 8192


DEFAULT_PARTITIONING = PartitioningConfig()


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    partitioning: PartitioningConfig = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the cosine similarity of their ``embedding`` values, in double
    precision, is at least ``threshold``. All links are found, but the pairs are not returned.
    ``n_links`` counts a row's direct neighbors, ``component_id`` is the smallest id in its
    connected component, and ``kept`` is true for rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. A row with a null id has no links or component
    and is kept. Rows with the same id have separate link counts but share a component. Other
    columns are ignored, and empty input yields no rows.

    Vectors are partitioned by nearest pivot and replicated only to cells where the triangle
    inequality allows a match (see ``pivots``). Cells are then joined independently, in tiles of
    bounded size. Large clusters of near-duplicates are resolved without pairwise comparison.
    Pruning depends on the data: if vectors are uniformly distributed in many dimensions, the
    pivots prune nothing and the cost is quadratic in the number of vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies from -1 to 1.")
    sc = embeddings.sparkSession.sparkContext
    reach = math.acos(threshold)
    vectors = _prepare_vectors(spread(embeddings))
    pivots = sc.broadcast(_sample_pivots(vectors.dropna(), reach, partitioning))
    assigned = spooled(_assign_cells(vectors, pivots, reach))
    valid_vectors = assigned.where(F.isnotnull("length"))

    block_rows = min(partitioning.block_rows, _choose_block_rows(valid_vectors))
    layout = sc.broadcast(_build_block_layout(valid_vectors, pivots.value, block_rows))
    routed = spooled(_route_to_blocks(valid_vectors, layout, reach))
    tiles = _build_tiles(routed, block_rows)

    def join_tile(tile: pa.Table) -> Columns:
        return _join_tile(tile, threshold)

    links = settled(map_groups(tiles, [*_BLOCK, "lane"], join_tile, _LINKED))
    return _build_vector_results(assigned, links.unionByName(_infer_core_links(routed)))


def drop_similar_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Drop the near-duplicates identified by ``find_similar_vectors``, preserving all columns."""
    duplicate_ids = (
        find_similar_vectors(embeddings, threshold)
        .where(~F.col("kept"))
        .select("vec_id")
    )
    packed = embeddings.select(
        F.col("vec_id").cast("bigint"), F.struct("*").alias("row")
    )
    return lookup(packed, duplicate_ids, ["vec_id"], "anti").select("row.*")


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (null for invalid rows). Float arrays are not upcast."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vec_id = F.col("vec_id").cast("bigint")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.forall(vector, lambda element: element.isNotNull())
    is_valid = vec_id.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return embeddings.select(
        vec_id.alias("vec_id"), F.when(is_valid, vector).alias("vector")
    )


def _sample_pivots(
    vectors: DataFrame, reach: float, config: PartitioningConfig
) -> dict[int, np.ndarray]:
    """Choose pivots for each vector length present in a bounded sample."""
    n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return {}
    n_pivots = min(math.ceil(n_rows / config.cell_rows), config.max_pivots)
    n_sampled = min(
        _SAMPLE_PER_PIVOT * n_pivots, math.ceil(_SAMPLE_VALUES / max_length)
    )
    sample = (
        vectors.sample(min(n_sampled / n_rows, 1.0), seed=0)
        .limit(2 * n_sampled)
        .toArrow()
    )
    return {
        matrix.shape[1]: choose_pivots(
            l2_normalize(matrix), reach, -(-len(matrix) // _SAMPLE_PER_PIVOT)
        )
        for _, matrix in group_by_length(sample["vector"])
    }


def _get_pivots_for_length(length: int, pivots: dict[int, np.ndarray]) -> np.ndarray:
    """Return the pivots for ``length``, or the first basis vector if it was not sampled."""
    return pivots[length] if length in pivots else np.eye(1, length)


def _iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(_MATRIX_CELLS // n_columns, 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def _assign_cells(vectors: DataFrame, pivots: Broadcast, reach: float) -> DataFrame:
    """Add a ``row_id`` to every row, and ``length``, ``cell`` and ``angle`` for valid vectors."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        cells = np.zeros(len(batch), np.int32)
        angles = np.zeros(len(batch))
        valid_indices = np.flatnonzero(batch["vector"].is_valid())
        for rows, matrix in group_by_length(batch["vector"].drop_null()):
            pivot_matrix = _get_pivots_for_length(matrix.shape[1], pivots.value)
            for chunk in _iter_row_slices(len(rows), len(pivot_matrix)):
                idx = valid_indices[rows[chunk]]
                cells[idx], angles[idx] = place(
                    l2_normalize(matrix[chunk]), pivot_matrix, reach
                )
        return {"cell": cells, "angle": angles}

    assignment = map_rows_to_struct(
        assign_batch, "cell INT, angle DOUBLE", vector=F.col("vector")
    )
    return vectors.withColumn("at", assignment).select(
        F.monotonically_increasing_id().alias("row_id"),
        "vec_id",
        "vector",
        F.array_size("vector").alias("length"),
        "at.*",
    )


def _choose_block_rows(vectors: DataFrame) -> int:
    """Choose a block size that yields about one tile per shuffle partition.

    Without pruning, b blocks produce b^2 / 2 block pairs, and each tile covers a few of them.
    """
    n_blocks = math.sqrt(
        2 * _GUESTS_PER_HOST * get_shuffle_partitions(vectors.sparkSession)
    )
    return max(math.ceil(vectors.count() / n_blocks), _SMALLEST_BLOCK)


def _build_block_layout(
    vectors: DataFrame, pivots: dict[int, np.ndarray], block_rows: int
) -> dict[int, tuple]:
    """Build ``Districts`` for each vector length, as plain tuples. Collects two rows per pivot."""
    aggregations = (F.count("*").alias("size"), F.max("angle").alias("radius"))
    cell_stats = vectors.groupBy("length", "cell").agg(*aggregations).toArrow()
    layout = {}
    for length in cell_stats["length"].unique().to_pylist():
        cells = cell_stats.filter(pc.field("length") == length)
        n_rows = min(block_rows, math.ceil(_BLOCK_VALUES / length))
        layout[length] = tuple(
            Districts.pack(_get_pivots_for_length(length, pivots), cells, n_rows)
        )
    return layout


def _route_to_blocks(vectors: DataFrame, layout: Broadcast, reach: float) -> DataFrame:
    """Add each vector's primary ``block``, replica blocks (``visits``) and ``core`` id, if any."""

    def route_batch(batch: pa.RecordBatch) -> Columns:
        cells = batch["cell"].to_numpy()
        salts = batch["draw"].to_numpy()
        parts = []
        for rows, matrix in group_by_length(batch["vector"]):
            districts = Districts(*layout.value[matrix.shape[1]])
            for chunk in _iter_row_slices(len(rows), len(districts.cells)):
                idx = rows[chunk]
                district_ids, blocks = districts.homes(cells[idx], salts[idx])
                replica_blocks = districts.visits(
                    l2_normalize(matrix[chunk]), district_ids, blocks, reach
                ).to_arrow()
                cores = pa.array(district_ids, mask=~districts.is_core[district_ids])
                parts.append(
                    pa.table(
                        {
                            "at": idx,
                            "block": blocks,
                            "core": cores,
                            "visits": replica_blocks,
                        }
                    )
                )
        return pa.concat_tables(parts).sort_by("at")

    input_cols = {
        "cell": F.col("cell"),
        "vector": F.col("vector"),
        "draw": F.xxhash64("row_id"),
    }
    routed = vectors.withColumn(
        "route", map_rows_to_struct(route_batch, _ROUTE, **input_cols)
    )
    return routed.select("row_id", "vec_id", "vector", "length", "route.*")


def _build_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Split each block into tiles of bounded size, using ``lane`` as a salt.

    Replicas from other blocks are hashed to one lane, and the block's own vectors (hosts) are
    copied to every lane. A core block that receives no replicas produces no tiles.
    """
    placement = F.posexplode(F.concat(F.array("block"), "visits")).alias(
        "stay", "block"
    )
    placements = routed.select(
        "row_id", "vec_id", "vector", "length", "core", placement
    )
    is_host = F.col("stay") == 0
    n_hosts = F.least(F.lit(block_rows), F.ceil(_BLOCK_VALUES / F.col("length")))
    n_lanes = F.greatest(
        F.ceil(F.count_if(~is_host) / (_GUESTS_PER_HOST * n_hosts)),
        F.bool_or(is_host & F.isnull("core")).cast("bigint"),
    )
    lane_counts = placements.groupBy(*_BLOCK).agg(
        F.when(F.bool_or(is_host), n_lanes).alias("n_lanes")
    )
    lane_counts = spooled(lane_counts.where("n_lanes > 0"))

    all_salts = F.sequence(F.lit(0), F.col("n_lanes") - 1)
    row_salt = F.array(F.pmod(F.xxhash64("row_id", "block"), "n_lanes"))
    return (
        placements.join(lane_counts, _BLOCK)
        .withColumn("lane", F.explode(F.when(is_host, all_salts).otherwise(row_salt)))
        .withColumns({"is_host": is_host, "in_core": F.isnotnull("core")})
        .drop("stay", "core", "n_lanes")
    )


def _join_tile(tile: pa.Table, threshold: float) -> Columns:
    """Compare hosts with replicas and, in lane 0, with each other unless they form a core.

    Returns only link counts and a spanning forest, rather than all matching pairs.
    """
    tile = tile.sort_by([("is_host", "descending")])
    n_hosts = np.count_nonzero(tile["is_host"].to_numpy())
    needs_self_join = tile["lane"][0].as_py() == 0 and not tile["in_core"][0].as_py()
    ((_, matrix),) = group_by_length(tile["vector"])
    comparator = _CosineComparator(matrix, threshold)
    union_find = _UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)

    query_rows = np.arange(1 if needs_self_join else n_hosts, len(tile))
    for chunk in _iter_row_slices(len(query_rows), n_hosts):
        rows, adjacency = comparator.links_to_earlier(query_rows[chunk], n_hosts)
        n_links[rows] += adjacency.sum(axis=1)
        n_links[: adjacency.shape[1]] += adjacency.sum(axis=0)
        union_find.connect(rows, adjacency)

    ids = tile["vec_id"].to_numpy()
    linked_rows = np.flatnonzero(n_links)
    min_ids = ids.copy()
    np.minimum.at(min_ids, union_find.roots, ids)
    return {
        "row_id": tile["row_id"].take(linked_rows),
        "node": ids[linked_rows],
        "parent": min_ids[union_find.roots[linked_rows]],
        "n_links": n_links[linked_rows],
    }


class _CosineComparator:
    """Computes cosine similarity in float32 and rechecks borderline pairs in float64."""

    def __init__(self, matrix: np.ndarray, threshold: float):
        self.matrix, self.threshold = matrix, threshold
        self.norms = np.sqrt(np.square(matrix).sum(axis=1))
        self.units = (matrix / self.norms[:, None]).astype(np.float32)
        self.error = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def links_to_earlier(
        self, rows: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare ``rows`` (sorted ascending) with earlier rows whose index is below ``limit``.

        Returns the rows that have at least one link, and their boolean adjacency matrix.
        """
        approx = self.units[rows] @ self.units[: min(rows[-1], limit)].T
        is_candidate = approx.max(axis=1) >= self.threshold - self.error
        rows = rows[is_candidate]
        approx = approx[is_candidate]
        adjacency = approx >= self.threshold - self.error
        adjacency &= np.arange(approx.shape[1]) < rows[:, None]
        borderline = np.argwhere(adjacency & (approx < self.threshold + self.error))
        for chunk in _iter_row_slices(len(borderline), self.matrix.shape[1]):
            row_idx, col_idx = borderline[chunk].T
            dot_products = (self.matrix[rows[row_idx]] * self.matrix[col_idx]).sum(
                axis=1
            )
            exact = dot_products / (self.norms[rows[row_idx]] * self.norms[col_idx])
            adjacency[row_idx, col_idx] = exact >= self.threshold
        has_link = adjacency.any(axis=1)
        return rows[has_link], adjacency[has_link]


class _UnionFind:
    """Tracks connected components within a tile, each rooted at its smallest row index."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def connect(self, rows: np.ndarray, adjacency: np.ndarray) -> None:
        """Merge the components of ``rows`` with those of their neighbors in ``adjacency``.

        Each row's first link is merged up front, which makes most remaining links redundant.
        """
        if len(rows):
            self._join(rows, adjacency.argmax(axis=1))
            needs_merge = adjacency & (
                self.roots[rows, None] != self.roots[: adjacency.shape[1]]
            )
            row_idx, col_idx = np.nonzero(needs_merge)
            self._join(rows[row_idx], col_idx)

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        root_mapping = np.arange(len(self.roots))
        children, parents = to_star_edges(self.roots[left], self.roots[right])
        root_mapping[children] = parents
        self.roots = root_mapping[self.roots]


def _infer_core_links(routed: DataFrame) -> DataFrame:
    """Infer the links within each core. A core is a clique, so no comparisons are needed."""
    core_keys = ["core", "length"]
    core_vectors = routed.where(F.isnotnull("core"))
    core_stats = core_vectors.groupBy(*core_keys).agg(
        F.min("vec_id").alias("parent"), (F.count("*") - 1).alias("n_links")
    )
    links = lookup(core_vectors, core_stats, core_keys, "inner")
    return links.select("row_id", F.col("vec_id").alias("node"), "parent", "n_links")


def _build_vector_results(vectors: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("row_id").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(links.where(F.col("node") > F.col("parent")))
    with_counts = vectors.select("row_id", "vec_id").join(link_counts, "row_id", "left")
    return lookup(with_counts, roots.toDF("vec_id", "root"), ["vec_id"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )
