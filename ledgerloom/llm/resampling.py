"""Select documents that resemble a target dataset using importance resampling.

Based on Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (2023). The corpus and the target are each modelled as a bag of hashed n-grams. A
document's weight is its log-likelihood ratio of target to corpus. Adding Gumbel noise and taking
the top scores samples without replacement, in proportion to the likelihood ratio.

Weights and scores are integers scaled by 1,000, so results do not depend on summation order.
"""

from fractions import Fraction
from itertools import accumulate
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, Ragged, map_slices
from ledgerloom.llm.documents import (
    row_key,
    clean_text,
    select_texts,
    pack_row,
    unpack_row_with_results,
)
from ledgerloom.llm.hashed_features import HashedFeatures
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import first_per_key, lookup, with_ordered_id
from ledgerloom.workspace import spooled

DEFAULT_FEATURES = HashedFeatures()

_SCORE_SCALE = 1000
_DOCUMENT_SCHEMA = "doc_id BIGINT, text_hash BIGINT, n_words BIGINT"
# Spark's monotonically increasing ids store the partition id above this many low bits.
_ROW_INDEX_BITS = 33


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    sample_fraction: Fraction = Fraction(5, 100),
    min_words: int = 20,
    seed: int = 42,
    features: HashedFeatures = DEFAULT_FEATURES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` is any table with a ``text`` column. Among documents with at least ``min_words``
    words, the top ``sample_fraction`` by score (rounded down) is sampled and ranked from 1. All
    others have a null rank. Ties go to the smaller id. The noise depends only on ``seed`` and the
    id, so results are reproducible.

    A null or wordless text has no features and a weight of 0, and long texts are not truncated.
    Every row is returned and ranked independently, including duplicates. A row with a null id gets
    the noise of an empty id and sorts last in ties. Other columns are ignored. Empty input gives
    empty output, and an empty target is treated as a uniform distribution over buckets.
    """
    return _score_and_rank(
        docs, target, sample_fraction, min_words, seed, features
    ).drop("text_hash")


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    sample_fraction: Fraction = Fraction(5, 100),
    min_words: int = 20,
    seed: int = 42,
    features: HashedFeatures = DEFAULT_FEATURES,
) -> DataFrame:
    """Return the rows sampled by ``score_documents``, with ``weight``, ``score`` and ``rank``.

    These overwrite existing columns of the same name, and all others are preserved. Rows with the
    same id and text are indistinguishable, so one of them is repeated for each sampled duplicate.
    """
    result_columns = ("weight", "score", "rank")
    sampled = _score_and_rank(
        docs, target, sample_fraction, min_words, seed, features
    ).where(F.isnotnull("rank"))
    sampled = sampled.select(
        F.struct("doc_id", "text_hash").alias("row_key"), *result_columns
    )
    packed_docs = select_texts(docs, pack_row()).select(row_key(), "row")
    packed_docs = first_per_key(
        lookup(packed_docs, sampled, ["row_key"], "semi"), ["row_key"], ["row_key"]
    )
    return unpack_row_with_results(
        lookup(sampled, packed_docs, ["row_key"]),
        {name: F.col(name) for name in result_columns},
    )


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's scaled log ratio of target probability to corpus probability.

    Add-one smoothing ensures that no bucket has zero probability.
    """
    corpus = corpus_counts + 1
    target = target_counts + 1
    ratios = (target * float(corpus.sum())) / (corpus * float(target.sum()))
    return np.floor(_SCORE_SCALE * np.log(ratios)).astype(np.int64)


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    sample_fraction: Fraction,
    min_words: int,
    seed: int,
    features: HashedFeatures,
) -> DataFrame:
    if not 0 <= sample_fraction <= 1:
        raise ValueError("The share to draw must lie from 0 to 1.")
    corpus_df = spooled(_hash_features(select_texts(spread(docs)), features))
    target_df = spread(target).select(
        F.lit(None).cast("bigint").alias("doc_id"), clean_text()
    )
    target_df = _hash_features(target_df.toDF("doc_id", "text"), features)
    log_ratios = compute_bucket_log_ratios(
        _collect_bucket_counts(corpus_df, features),
        _collect_bucket_counts(target_df, features),
    )

    def compute_weights(batch: pa.RecordBatch) -> Columns:
        buckets = features.unpack(batch["buckets"])
        weights = Ragged(log_ratios[buckets.values], buckets.sizes).totals()
        passthrough = {name: batch[name] for name in ("doc_id", "text_hash", "n_words")}
        return passthrough | {"n_features": buckets.sizes, "weight": weights}

    weighted = map_slices(
        corpus_df,
        compute_weights,
        f"{_DOCUMENT_SCHEMA}, n_features BIGINT, weight BIGINT",
    )
    scored = spooled(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    return _add_global_rank(
        scored,
        F.col("n_words") >= min_words,
        Fraction(sample_fraction).limit_denominator(10**12),
    )


def _hash_features(texts: DataFrame, features: HashedFeatures) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        n_words, buckets = features.of(batch["text"])
        passthrough = {name: batch[name] for name in ("doc_id", "text_hash")}
        return passthrough | {"n_words": n_words, "buckets": features.pack(buckets)}

    keyed = texts.withColumn("text_hash", F.xxhash64("text"))
    return map_slices(keyed, extract_features, f"{_DOCUMENT_SCHEMA}, buckets BINARY")


def _collect_bucket_counts(hashed: DataFrame, features: HashedFeatures) -> np.ndarray:
    """Count features per bucket across all rows, collecting one row per bucket to the driver."""

    def count_by_bucket(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(features.unpack(batch["buckets"]).values)
        return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_slices(
        hashed.select("buckets"), count_by_bucket, "bucket INT, n BIGINT"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCORE_SCALE * F.log(-F.log(uniform)))


def _add_global_rank(
    scored: DataFrame, is_eligible: Column, sample_fraction: Fraction
) -> DataFrame:
    """Add a global ``rank`` to the top ``sample_fraction`` of eligible rows.

    Range-partitions and sorts the rows, then offsets each partition's row numbers by the total
    size of the preceding partitions.
    """
    order = [~is_eligible, F.desc("score"), F.asc_nulls_last("doc_id"), "text_hash"]
    ordered = with_ordered_id(scored, order, "place")
    partition_id = F.shiftright("place", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(
        ordered.where(is_eligible).groupBy(partition_id).count().collect()
    )
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    rank = (
        F.get(F.lit(np.array(offsets)), partition_id)
        + F.col("place") % 2**_ROW_INDEX_BITS
        + 1
    )
    is_sampled = is_eligible & (rank <= floor(sample_fraction * offsets[-1]))
    return ordered.withColumn("rank", F.when(is_sampled, rank)).drop("place")
