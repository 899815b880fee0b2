"""Segment accounts with k-means on their feed usage and share of outgoing records.

k-means is sensitive to initialization, and running many restarts on all accounts would take
hundreds of passes. Instead, one pass bins the accounts into a fixed-size grid, the restarts run on
the grid, and the best centroids are refined on the full data. Sums use exact decimals, so the
segments are deterministic regardless of partitioning.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import (
    INTERNAL_TRANSFERS,
    NFT_TRANSFERS,
    TOKEN_TRANSFERS,
)
from ledgerloom.operators.records import get_current_records
from ledgerloom.workspace import checkpoint_eagerly

FEATURE_COLUMNS = ("internal_share", "token_share", "nft_share", "out_share")
MIN_RECORDS = 20
N_SEGMENTS = 4

# The grid has at most 17^4 cells, regardless of the number of accounts.
_GRID_STEPS = 16
_N_RESTARTS = 30
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 1e-4


def compute_account_features(
    records: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` across all chains for accounts with enough current records."""
    feed, n_records = F.col("feed"), F.count("*")
    conditions = (
        feed == INTERNAL_TRANSFERS,
        feed == TOKEN_TRANSFERS,
        feed == NFT_TRANSFERS,
        F.col("from_address") == F.col("account"),
    )
    shares = [
        (F.count_if(condition) / n_records).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions, strict=True)
    ]
    accounts = (
        get_current_records(records)
        .groupBy("account")
        .agg(n_records.alias("n_records"), *shares)
    )
    return accounts.where(F.col("n_records") >= min_records)


def with_segment(accounts: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Add ``segment``, the k-means cluster index from 0 to ``k`` - 1."""
    accounts = checkpoint_eagerly(accounts)
    max_range = accounts.agg(
        F.greatest(*(F.max(name) - F.min(name) for name in FEATURE_COLUMNS))
    ).first()[0]
    if not max_range:
        return accounts.withColumn("segment", F.lit(0).cast("bigint"))

    cell = F.array(
        *(F.floor(F.col(name) * (_GRID_STEPS / max_range)) for name in FEATURE_COLUMNS)
    )
    centroids = _choose_initial_centroids(*_compute_group_means(accounts, cell), k)
    for _ in range(_MAX_ITERATIONS):
        if len(centroids) < k:
            centroids = np.vstack(
                [centroids, _find_farthest_point(accounts, centroids)]
            )
        previous = np.unique(centroids, axis=0)
        centroids = np.unique(
            _compute_group_means(accounts, _nearest_centroid(previous)["segment"])[0],
            axis=0,
        )
        if (
            previous.shape == centroids.shape
            and np.abs(previous - centroids).max() < _CONVERGENCE_TOLERANCE * max_range
        ):
            break
    else:
        warnings.warn(
            f"The segments still moved after {_MAX_ITERATIONS} passes.", stacklevel=2
        )
    return accounts.withColumn(
        "segment", _nearest_centroid(centroids)["segment"].cast("bigint")
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the nearest centroid's squared ``distance`` and ``segment`` index as a struct."""

    def build_candidate(segment: int, centroid: list[float]) -> Column:
        distance = sum(
            (F.col(name) - coord) ** 2
            for name, coord in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids.tolist())))
    )


def _find_farthest_point(
    accounts: DataFrame, centroids: np.ndarray
) -> tuple[float, ...]:
    farthest = F.max(
        F.struct(_nearest_centroid(centroids)["distance"], *FEATURE_COLUMNS)
    )
    return tuple(accounts.agg(farthest).first()[0])[1:]


def _compute_group_means(
    accounts: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's feature means and size. The number of groups must be bounded."""
    sums = [F.sum(F.col(name).cast("decimal(16,15)")) for name in FEATURE_COLUMNS]
    groups = accounts.groupBy(group_key).agg(F.count("*"), *sums).collect()
    totals = np.array([row[1:] for row in sorted(groups)], dtype=float)
    return totals[:, 1:] / totals[:, :1], totals[:, 0]


def _choose_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ fits on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_kmeans(rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (
        fit_kmeans(np.random.default_rng(seed)) for seed in range(_N_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
