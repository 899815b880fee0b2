"""Pivot-based partitioning and candidate pruning for a range join on vectors.

The angle between two vectors is a metric, so a cosine threshold defines a maximum angle. Each
vector is assigned to its nearest pivot. A pivot has two cells: a *core* cell, within half the
maximum angle, and an *outer* cell. By the triangle inequality, all vectors in a core match.

Cells are bin-packed into groups called *districts*, which are split into *blocks* of bounded size.
A vector probes each lower-numbered block that may contain a match, so every matching pair is found
exactly once.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import Ragged, contiguous

# Well above the rounding error of an angle, even where the arc cosine is steepest.
_TOLERANCE = 1e-5
# A core gets a dedicated district if it exceeds this fraction of a block.
_LARGE_CORE_FRACTION = 1 / 32


def group_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix for each distinct vector length.

    Rows are scaled by powers of two, which preserves cosines and keeps squares from overflowing.
    """
    ragged = Ragged.from_arrow(contiguous(vectors))
    for length in np.unique(ragged.sizes):
        matrix = (
            ragged.only(ragged.sizes == length)
            .values.reshape(-1, length)
            .astype(np.float64)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield np.flatnonzero(ragged.sizes == length), np.ldexp(matrix, -exponents)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def choose_pivots(sample: np.ndarray, max_angle: float, n_pivots: int) -> np.ndarray:
    """Return the centroids of the largest clusters in a sample of unit vectors.

    The choice of pivots does not affect the join result. One pivot covers a whole cluster, so that
    a large group of near-duplicates becomes a single core.
    """
    clusters = []
    min_cosine = math.cos(min(max_angle, math.pi / 4))
    while len(sample):
        in_cluster = sample @ sample[0] >= min_cosine
        in_cluster[0] = True
        clusters.append((np.count_nonzero(in_cluster), sample[in_cluster].sum(axis=0)))
        sample = sample[~in_cluster]
    clusters.sort(key=lambda cluster: -cluster[0])
    return l2_normalize(np.array([centroid for _, centroid in clusters[:n_pivots]]))


def place(
    unit_vectors: np.ndarray, pivots: np.ndarray, max_angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell id and its angle to the nearest pivot.

    Pivot p has core cell 2p and outer cell 2p + 1.
    """
    cosines = unit_vectors @ pivots.T
    angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
    return 2 * cosines.argmax(axis=1) + (angles > max_angle / 2 - _TOLERANCE), angles


class Districts(NamedTuple):
    """Partition layout for vectors of one length.

    ``cells`` lists the non-empty cells in district order, and ``radii`` their maximum angles from
    their pivots. The remaining arrays hold each district's start offset in those lists, its first
    block, its block count, and whether it is a single core.
    """

    pivots: np.ndarray
    cells: np.ndarray
    radii: np.ndarray
    first_cells: np.ndarray
    first_blocks: np.ndarray
    n_blocks: np.ndarray
    is_core: np.ndarray

    @classmethod
    def pack(
        cls, pivots: np.ndarray, cell_stats: pa.Table, block_rows: int
    ) -> "Districts":
        """Bin-pack cells into districts, given each ``cell`` with its ``size`` and ``radius``.

        Large cores come first, to avoid replicating their many vectors. Small cells share a block,
        so that adding pivots never increases replication.
        """
        cell_stats = cell_stats.sort_by("cell")
        cells, sizes, radii = (
            cell_stats[name].to_numpy() for name in ("cell", "size", "radius")
        )
        is_large_core = (cells % 2 == 0) & (
            sizes > max(_LARGE_CORE_FRACTION * block_rows, 1)
        )
        order = np.lexsort((-sizes * is_large_core, ~is_large_core))
        sizes = sizes[order]
        is_large_core = is_large_core[order]

        first_cells, remaining_capacity = [], 0
        for index, size in enumerate(sizes.tolist()):
            if size > remaining_capacity:
                first_cells.append(index)
                remaining_capacity = 0 if is_large_core[index] else block_rows
            remaining_capacity -= size
        n_blocks = -(-np.add.reduceat(sizes, first_cells) // block_rows)
        districts = (np.array(first_cells), np.cumsum(n_blocks) - n_blocks, n_blocks)
        return cls(
            pivots, cells[order], radii[order], *districts, is_large_core[first_cells]
        )

    def homes(
        self, cells: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to its cell's district and, by its random salt, to a block in it."""
        cell_positions = np.zeros(2 * len(self.pivots), np.int64)
        cell_positions[self.cells] = np.arange(len(self.cells))
        districts = (
            np.searchsorted(self.first_cells, cell_positions[cells], "right") - 1
        )
        return (
            districts,
            self.first_blocks[districts] + salts % self.n_blocks[districts],
        )

    def visits(
        self,
        unit_vectors: np.ndarray,
        districts: np.ndarray,
        blocks: np.ndarray,
        max_angle: float,
    ) -> Ragged:
        """Return the blocks each vector must probe, given its assigned district and block."""
        is_candidate = np.logical_or.reduceat(
            self._may_link(unit_vectors, max_angle), self.first_cells, axis=1
        )
        is_candidate[np.arange(len(unit_vectors)), districts] = ~self.is_core[districts]
        rows, candidates = np.nonzero(is_candidate)
        n_lower_blocks = np.clip(
            blocks[rows] - self.first_blocks[candidates], 0, self.n_blocks[candidates]
        )
        probes = Ragged(
            np.repeat(self.first_blocks[candidates], n_lower_blocks), n_lower_blocks
        )
        n_probes = np.bincount(rows, n_lower_blocks, len(unit_vectors)).astype(np.int64)
        return Ragged(probes.values + probes.places(), n_probes)

    def _may_link(self, unit_vectors: np.ndarray, max_angle: float) -> np.ndarray:
        """Check, for each vector and cell, whether the triangle inequality allows a match.

        A match lies within ``max_angle`` of the vector and within the cell's radius of its pivot.
        It is also closer to that pivot than to the vector's own, so it lies across the hyperplane
        bisecting the two pivots, which must therefore be within ``max_angle`` as well.
        """
        pivots = self.pivots[self.cells // 2]
        cosines = unit_vectors @ pivots.T
        search_radii = self.radii + max_angle + _TOLERANCE
        in_ball = cosines >= np.where(
            search_radii < math.pi, np.cos(search_radii), -np.inf
        )
        nearest = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[nearest] @ pivots.T, 0))
        margins = cosines.max(axis=1, keepdims=True) - cosines
        return in_ball & (
            margins
            <= pivot_distances * math.sin(min(max_angle, math.pi / 2)) + _TOLERANCE
        )
