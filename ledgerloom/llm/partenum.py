"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, so sets are compared within size bands, each set in its own band
and the next. Within a band, similar sets differ in at most k elements. The domain is split into
more than k / 2 partitions, so some partition has at most one difference. Each partition is split
into three cells, two of which must then match. A signature hashes a set's elements in one such
subset of cells.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.batches import Ragged
from ledgerloom.llm.words import mix64

_CELLS_PER_PART = 3
_SUBSETS = tuple(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1))


class Signatures(NamedTuple):
    """Each set's signature hashes, and the minimum number it shares with any similar set."""

    keys: Ragged
    n_shared: np.ndarray


def signatures(
    sets: Ragged, threshold: Fraction, granularity: int = 1
) -> list[Signatures]:
    """Compute signatures of non-empty hash sets for their own size band and the next.

    Two sets with a Jaccard similarity of at least ``threshold`` match in the larger set's band.
    ``granularity`` multiplies the partition count: higher values produce more signatures, but each
    set needs a smaller fraction of them.
    """
    upper_bounds = _band_upper_bounds(int(sets.sizes.max(initial=1)), threshold)
    bands = np.searchsorted(upper_bounds, sets.sizes)
    return [
        _compute_band_signatures(
            sets, upper_bounds[bands + offset], threshold, granularity
        )
        for offset in (0, 1)
    ]


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size, up to one band past the one containing ``max_size``."""
    upper_bounds = [0, 1 // threshold]
    while upper_bounds[-2] < max_size:
        upper_bounds.append((upper_bounds[-1] + 1) // threshold)
    return np.array(upper_bounds[1:])


def _max_differences(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return size_sums * ratio.numerator // ratio.denominator


def _compute_band_signatures(
    sets: Ragged, upper_bounds: np.ndarray, threshold: Fraction, granularity: int
) -> Signatures:
    """Compute each set's signatures for the band with the given upper bound.

    Uses a third more partitions than required, so that a set can skip its most frequent signatures.
    """
    n_parts = granularity * (2 * _max_differences(2 * upper_bounds, threshold) // 3 + 1)
    cells = Ragged(
        np.zeros(_CELLS_PER_PART * n_parts.sum(), np.int64), _CELLS_PER_PART * n_parts
    )
    row_indices = sets.rows()
    cell_indices = (sets.values & 0xFFFFFFFF) * cells.sizes[row_indices] >> 32
    np.add.at(cells.values, cells.offsets[row_indices] + cell_indices, sets.values)

    subset_sums = (
        cells.values.reshape(-1, _CELLS_PER_PART)[:, _SUBSETS].sum(axis=2).ravel()
    )
    keys = Ragged(subset_sums, len(_SUBSETS) * n_parts)
    subset_salts = mix64((upper_bounds[keys.rows()] << 32) + keys.places())

    max_match_sizes = np.minimum(
        sets.sizes * threshold.denominator // threshold.numerator, upper_bounds
    )
    max_diffs = _max_differences(sets.sizes + max_match_sizes, threshold)
    # A partition with d differences keeps at least 2 - d of its signatures, and at least 3 - 2d.
    n_shared = np.maximum(2 * n_parts - max_diffs, 3 * n_parts - 2 * max_diffs)
    return Signatures(Ragged(mix64(subset_sums + subset_salts), keys.sizes), n_shared)
