"""Split a DataFrame into batches covering consecutive time ranges."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_batch_boundaries(df: DataFrame, time_col: str, n_batches: int) -> list[int]:
    """Return boundaries, in epoch seconds, that split ``df`` into batches of roughly equal size.

    Boundaries are based on exact per-minute counts, so they are deterministic across job restarts.
    """
    fractions = [index / n_batches for index in range(1, n_batches)]
    minute_counts = df.groupBy(
        F.floor(F.unix_seconds(time_col) / 60).alias("minute")
    ).count()
    quantiles = F.percentile(
        "minute", F.lit(fractions).cast("array<double>"), F.col("count")
    )
    return [
        int(minute) * 60 for minute in minute_counts.agg(quantiles).first()[0] or []
    ]


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` into ``[start, end)`` time ranges. The first and last are open-ended."""
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = df
        if start is not None:
            batch = batch.where(F.col(time_col) >= F.timestamp_seconds(F.lit(start)))
        if end is not None:
            batch = batch.where(F.col(time_col) < F.timestamp_seconds(F.lit(end)))
        batches.append(batch)
    return batches
