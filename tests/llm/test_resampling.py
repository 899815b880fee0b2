import hashlib
import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.checksums import crc32_of_spans
from ledgerloom.llm.hashed_features import HashedFeatures
from ledgerloom.llm.queries import likeness_to_benchmark
from ledgerloom.llm.resampling import resample_documents, score_documents
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.session import temporary_settings
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    id_order,
    lower,
    make_edge_case_texts,
    generate_text,
    runs,
    words,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def extract_words(text):
    return words(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def hash_ngrams_to_buckets(text, max_words=3, n_buckets=10_000):
    ngrams = (
        ngram for n in range(1, max_words + 1) for ngram in runs(extract_words(text), n)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def noise(doc_id):
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def brute_force(rows, targets, percent=5):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams_to_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in corpus_counts.items()
    }
    scored_rows, eligible_rows = [], []
    for doc_id, text in rows:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams_to_buckets(text))
        scored_rows.append(
            [
                doc_id,
                len(hash_ngrams_to_buckets(text)),
                weight,
                weight + noise(doc_id),
                None,
            ]
        )
        if len(extract_words(text)) >= 20:
            eligible_rows.append(scored_rows[-1])
    eligible_rows.sort(key=lambda row: (-row[3], id_order(row[0])))
    for rank, row in enumerate(
        eligible_rows[: percent * len(eligible_rows) // 100], start=1
    ):
        row[4] = rank
    return scored_rows


def create_target_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text STRING")


def test_checksums_match_zlib_across_span_lengths():
    data = np.random.default_rng(0).integers(0, 256, 300_000, np.uint8)
    lengths = np.array([*range(300), *range(300), 1000, 1000, 4096, 250_001])
    starts = np.arange(len(lengths)) * 7
    expected = [
        zlib.crc32(data[start : start + n])
        for start, n in zip(starts, lengths, strict=True)
    ]
    assert crc32_of_spans(data, starts, lengths).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("aB é_😀\x00\n1", max_size=30)),
    st.sampled_from([7, 10_000, 100_000]),
)
def test_hashed_features_match_reference_on_arbitrary_texts(texts, n_buckets):
    features = HashedFeatures(4, n_buckets)
    n_words, buckets = features.of(pa.array(texts, pa.string()))
    unpacked = features.unpack(features.pack(buckets)).to_arrow().to_pylist()
    assert n_words.tolist() == [len(extract_words(text)) for text in texts]
    assert list(map(sorted, unpacked)) == [
        sorted(hash_ngrams_to_buckets(text, 4, n_buckets)) for text in texts
    ]


@pytest.mark.parametrize("percent", [5, 100])
def test_matches_brute_force_on_edge_cases(spark, percent):
    rows = [*make_edge_case_texts(), (7001, f"a {'Xy' * 40_000} b")]
    targets = [text for _, text in rows[10:30]] + [None, ""]
    docs = documents(spark, rows, clashing=True)
    target_df = create_target_df(spark, targets)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scored_df = score_documents(docs, target_df, Fraction(percent, 100))
    assert_same_rows(
        collect_sorted_rows(scored_df, *COLUMNS), brute_force(rows, targets, percent)
    )


def test_matches_brute_force_on_sample_tables(spark, sample_folder):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    benchmark_items = collect_sorted_rows(
        read_corpus_table(spark, sample_folder, "benchmark"), "text"
    )
    expected = brute_force(rows, [text for (text,) in benchmark_items])
    assert_same_rows(
        collect_sorted_rows(likeness_to_benchmark(spark, sample_folder)), expected
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    noise_counts = Counter(map(noise, range(3000)))
    tied_ids = [
        doc_id
        for doc_id in range(3000)
        if noise(doc_id) == noise_counts.most_common(1)[0][0]
    ]
    docs = documents(spark, [(doc_id, "word " * 20) for doc_id in tied_ids])
    scored_df = score_documents(
        docs, create_target_df(spark, []), Fraction(2, len(tied_ids))
    )
    assert dict(collect_sorted_rows(scored_df.dropna(), "rank", "doc_id")) == {
        1: tied_ids[0],
        2: tied_ids[1],
    }


def test_resampling_returns_full_rows_similar_to_target(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 60, 20 if doc_id < 10 else 3000))
        for doc_id in range(200)
    ]
    target_df = create_target_df(
        spark, [generate_text(rng, 500, 20) for _ in range(40)]
    )
    sampled = resample_documents(
        documents(spark, rows, clashing=True), target_df
    ).toArrow()
    assert sorted(
        zip(*sampled.select(["doc_id", "text"]).to_pydict().values(), strict=True)
    ) == (rows[:10])
    assert sorted(sampled["rank"].to_pylist()) == list(range(1, 11))
    assert all(
        sampled[name][0].as_py() == "extra"
        for name in set(CONFLICTING_COLUMNS) - {"rank", "weight"}
    )


def test_handles_empty_corpus_and_empty_target(spark):
    rows = make_edge_case_texts()[:40]
    empty_target_df = create_target_df(spark, [])
    assert (
        score_documents(
            documents(spark, []), create_target_df(spark, ["a b"])
        ).collect()
        == []
    )
    scored_df = score_documents(documents(spark, rows), empty_target_df)
    assert_same_rows(collect_sorted_rows(scored_df, *COLUMNS), brute_force(rows, []))
