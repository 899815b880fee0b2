"""Verify candidate duplicate n-grams by comparing their words, to rule out hash collisions.

A *passage* is a sequence of consecutive n-grams in one row, beginning at word ``start``, whose
hashes all first occur in the same document, ``source_id``. A passage is an *original* if its
``source_id`` equals its ``doc_id``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_groups
from ledgerloom.llm.words import TokenizedTexts
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import settled

PASSAGES = (
    "doc_id BIGINT, text_hash BIGINT, source_id BIGINT, start BIGINT, text STRING"
)
LAST_ID = np.iinfo(np.int64).max

_VERDICTS = (
    "doc_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT, unmatched STRING"
)
_LANE_BYTES = 2 * 2**20


def find_exact_repeats(passages: DataFrame, run: int, n_buckets: int) -> DataFrame:
    """Return word spans (``start`` to ``end``) where every n-gram of ``run`` words is a duplicate.

    Passages are co-partitioned with the originals of their source document. An n-gram missing
    from its source is a hash collision. Its true first occurrence is then also unmatched, so
    these few n-grams are resolved separately by grouping on their text.
    """
    find_spans = partial(_find_repeated_spans, run=run)
    salted = _assign_salted_buckets(passages, n_buckets)
    spans = settled(map_groups(salted, ["bucket", "lane"], find_spans, _VERDICTS))
    sort_key = F.coalesce("doc_id", F.lit(LAST_ID))
    collisions = spans.where(F.isnotnull("unmatched"))
    first_ids = collisions.groupBy("unmatched").agg(F.min(sort_key).alias("first_id"))
    duplicates = lookup(collisions, first_ids, ["unmatched"], "inner").where(
        sort_key > F.col("first_id")
    )
    matched = spans.where(F.isnull("unmatched"))
    return matched.unionByName(duplicates.drop("first_id")).drop("unmatched")


def id_sort_keys(table: pa.Table, column: str = "doc_id") -> np.ndarray:
    """Convert an id column to numeric sort keys that order nulls last."""
    return table[column].fill_null(LAST_ID).to_numpy()


def find_consecutive_ranges(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find maximal ranges of consecutive positions with equal labels.

    Returns the first and last index (inclusive) of each range.
    """
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = np.diff(positions) != 1
    for label in labels:
        is_boundary[1:-1] |= label[1:] != label[:-1]
    return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])


def _assign_salted_buckets(passages: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket passages by source, salt copies across lanes, and replicate originals to every lane.

    This mitigates skew by spreading the comparisons for a heavily copied document over many tasks.
    """
    source_hash = F.xxhash64(F.coalesce("source_id", "text_hash"))
    bucketed = passages.withColumn("bucket", F.pmod(source_hash, F.lit(n_buckets)))
    is_original = F.col("doc_id").eqNullSafe(F.col("source_id"))
    copied_bytes = F.sum(F.when(is_original, 0).otherwise(F.octet_length("text")))
    lane_counts = bucketed.groupBy("bucket").agg(
        (F.floor(copied_bytes / _LANE_BYTES) + 1).alias("n_lanes")
    )
    row_salt = F.array(F.pmod(F.xxhash64("doc_id", "text_hash"), "n_lanes"))
    salts = F.when(is_original, F.sequence(F.lit(0), F.col("n_lanes") - 1)).otherwise(
        row_salt
    )
    # Small enough to broadcast: one row per bucket, each covering several megabytes of text.
    with_counts = bucketed.join(F.broadcast(lane_counts), "bucket")
    return with_counts.withColumn("lane", F.explode(salts)).drop("n_lanes")


def _find_repeated_spans(lane: pa.Table, run: int) -> Columns:
    """Return the maximal duplicate spans within one lane, plus each ``unmatched`` n-gram."""
    words = TokenizedTexts(lane["text"])
    ngram_offsets, ngram_ids = _assign_ngram_ids(words, run)
    rows = words.rows[ngram_offsets]
    doc_ids = id_sort_keys(lane)
    starts = lane["start"].to_numpy()[rows] + ngram_offsets - words.offsets[rows]
    doc_keys = _encode_pairs(
        _dictionary_encode(doc_ids), _dictionary_encode(lane["text_hash"].to_numpy())
    )
    is_duplicate = _exceeds_group_min(doc_ids[rows], ngram_ids)
    remaining = np.flatnonzero(~is_duplicate)
    is_duplicate[remaining] = _exceeds_group_min(
        starts[remaining],
        _encode_pairs(doc_keys[rows[remaining]], ngram_ids[remaining]),
    )

    duplicates = np.flatnonzero(is_duplicate)
    first_idx, last_idx = (
        duplicates[bounds]
        for bounds in find_consecutive_ranges(
            ngram_offsets[duplicates], rows[duplicates]
        )
    )
    collisions = np.flatnonzero(
        ~is_duplicate & (doc_ids != id_sort_keys(lane, "source_id"))[rows]
    )
    collision_ngrams = (
        words.vocabulary.take(words.codes[pos : pos + run])
        for pos in ngram_offsets[collisions]
    )
    unmatched = [None] * len(first_idx) + [
        " ".join(ngram.to_pylist()) for ngram in collision_ngrams
    ]
    first_idx = np.append(first_idx, collisions)
    last_idx = np.append(last_idx, collisions)
    return {
        "doc_id": lane["doc_id"].take(rows[first_idx]),
        "text_hash": lane["text_hash"].take(rows[first_idx]),
        "start": starts[first_idx],
        "end": starts[last_idx] + run,
        "unmatched": unmatched,
    }


def _assign_ngram_ids(words: TokenizedTexts, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start offset and an id shared only by identical n-grams.

    Uses prefix doubling: each id is derived from the ids of the n-gram's two halves
    (Karp, Miller and Rosenberg, 1972).
    """
    ngram_ids, length = words.codes, 1
    while length < run:
        step = min(length, run - length)
        ngram_ids = _encode_pairs(ngram_ids[:-step], ngram_ids[step:])
        length = length + step
    ngram_offsets = np.flatnonzero(
        words.rows[: len(ngram_ids)] == words.rows[run - 1 :]
    )
    return ngram_offsets, ngram_ids[ngram_offsets]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )


def _exceeds_group_min(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_mins = np.full(groups.max(initial=0) + 1, LAST_ID)
    np.minimum.at(group_mins, groups, values)
    return values > group_mins[groups]
