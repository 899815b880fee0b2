import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import jaccard_join, partenum
from ledgerloom.llm.batches import Ragged
from ledgerloom.llm.components import find_connected_components
from ledgerloom.llm.jaccard_join import find_similar_documents
from ledgerloom.llm.venues import partition_into_tiles, find_cores
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    lower,
    mutate_text,
    make_edge_case_texts,
    generate_text,
    runs,
    words,
)


def brute_force(rows, length, threshold):
    tokenized_texts = [words(lower(text)) for _, text in rows]
    shingle_sets = [
        set(runs(tokens, min(length, len(tokens) or 1))) for tokens in tokenized_texts
    ]
    ids = [doc_id for doc_id, _ in rows]
    eligible = [
        idx
        for idx, shingles in enumerate(shingle_sets)
        if shingles and ids[idx] is not None
    ]

    def is_similar(a, b):
        n_common = len(a & b)
        return n_common >= threshold * (len(a) + len(b) - n_common)

    links = [
        (a, b)
        for a in eligible
        for b in eligible
        if a != b and is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component = {doc_id: doc_id for doc_id in ids}
    while pending_links := [
        (a, b) for a, b in links if component[ids[a]] > component[ids[b]]
    ]:
        for a, b in pending_links:
            component[ids[a]] = min(component[ids[a]], component[ids[b]])
    sources = [a for a, _ in links]
    return [
        (doc_id, len(shingle_sets[idx]), component[doc_id], sources.count(idx))
        for idx, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "crowd"),
    [(3, Fraction(9, 10), 64), (5, Fraction(8, 10), 3), (1, Fraction(1, 2), 1)],
)
def test_matches_brute_force_on_edge_cases(spark, length, threshold, crowd):
    rows = make_edge_case_texts(length)
    result_df = find_similar_documents(
        documents(spark, rows, clashing=True), length, threshold, crowd, 4
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force(rows, length, threshold)
    )


def test_finds_all_links_in_large_near_duplicate_cluster_and_chain(spark, as_if_large):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    texts = [generate_text(rng, 80)]
    for _ in range(60):
        texts.append(mutate_text(rng, texts[-1], 1))
    texts += [mutate_text(rng, original, rng.randrange(6)) for _ in range(250)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result_df = find_similar_documents(
        documents(spark, rows), 3, Fraction(9, 10), block_rows=40
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force(rows, 3, Fraction(9, 10))
    )


def test_components_are_the_same_without_counting_links(spark):
    rng = random.Random(5)
    original = generate_text(rng, 150)
    rows = make_edge_case_texts() + [
        (-99 - n, mutate_text(rng, original, rng.randrange(9))) for n in range(120)
    ]
    result_df = find_similar_documents(
        documents(spark, rows), block_rows=10, count_links=False
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [row[:3] for row in brute_force(rows, 5, Fraction(8, 10))],
    )


def make_near_duplicates(n_copies):
    """Return copies with two words replaced; two copies link only if they share an edit position."""
    rng = random.Random(6)
    template = [f"word{n}" for n in range(150)]

    def make_variant(doc_id):
        edit_positions = rng.sample(range(5, 145, 14), 2)
        return " ".join(
            f"own{doc_id}" if idx in edit_positions else w
            for idx, w in enumerate(template)
        )

    return [(doc_id, make_variant(doc_id)) for doc_id in range(n_copies)]


def test_contracting_sparse_clusters_preserves_components(spark):
    rng = random.Random(7)
    original = generate_text(rng, 150)
    texts = [mutate_text(rng, original, rng.randrange(1, 5)) for _ in range(300)]
    rows = [(rng.randrange(-900, 900), text) for text in texts] + [
        (None, original),
        (0, None),
    ]
    docs = documents(spark, rows)
    result_df = find_similar_documents(
        docs, 3, Fraction(9, 10), block_rows=10, count_links=False
    )
    expected = [row[:3] for row in brute_force(rows, 3, Fraction(9, 10))]
    assert 20 < len({component for _, _, component in expected}) < 200
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_comparisons_scale_linearly_with_sparse_cluster_size(spark, monkeypatch):
    map_groups = jaccard_join.map_groups
    comparison_counts = []

    def map_groups_spy(tiles_df, keys, *args):
        comparison_counts[-1] += sum(
            row["count"] ** 2 for row in tiles_df.groupBy(*keys).count().collect()
        )
        return map_groups(tiles_df, keys, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    for n_copies in (1000, 4000):
        comparison_counts.append(0)
        docs = documents(spark, make_near_duplicates(n_copies))
        result_df = find_similar_documents(
            docs, 3, Fraction(88, 100), block_rows=50, count_links=False
        )
        assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert 0 < comparison_counts[1] <= 5 * comparison_counts[0]


def test_core_members_are_compared_only_with_non_members(spark):
    shingle_sets = [[*range(100), 1000 + n] for n in range(500)] + [list(range(80))]
    candidates_df = spark.createDataFrame(
        [
            (n, n.to_bytes(2), 1, shingles, [0])
            for n, shingles in enumerate(shingle_sets)
        ],
        "doc_id LONG, set_key BINARY, n_copies LONG, shingles ARRAY<LONG>, venues ARRAY<LONG>",
    )
    cores_df = find_cores(candidates_df, Fraction(19, 20), block_rows=10)
    assert set(collect_sorted_rows(cores_df, "doc_id", "pivot_id")) == {
        (n, 0) for n in range(500)
    }
    tile_counts_df = (
        partition_into_tiles(candidates_df, cores_df, block_rows=10)
        .groupBy("doc_id")
        .count()
    )
    assert dict(tile_counts_df.collect()) == dict.fromkeys(range(500), 1) | {500: 51}


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "b c d e f g h i j k"),
    ]
    result_df = find_similar_documents(documents(spark, rows), 1, 0.9)
    assert collect_sorted_rows(result_df) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 10, 3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_sorted_rows(
        find_similar_documents(documents(spark, rows))
    ) == brute_force(rows, 5, 0.8)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.integers(50, 100),
    st.integers(1, 6),
    st.randoms(use_true_random=True),
)
def test_similar_sets_share_guaranteed_number_of_signatures(
    n_common, percent, granularity, rng
):
    threshold = Fraction(percent, 100)
    union = [rng.getrandbits(63) for _ in range(n_common // threshold)]
    n_left_only = rng.randint(0, len(union) - n_common)
    left = union[: n_left_only + n_common]
    right = union[n_left_only:]
    sets = Ragged(np.array(left + right), np.array([len(left), len(right)]))
    left_bands, right_bands = (
        [
            (set(band.keys.values[band.keys.rows() == row]), band.n_shared[row])
            for band in partenum.signatures(sets, threshold, granularity)
        ]
        for row in (0, 1)
    )
    pairs = [(len(a & b), m, n) for a, m in left_bands for b, n in right_bands]
    assert any(n_shared >= max(m, n) and min(m, n) > 0 for n_shared, m, n in pairs)


def test_finds_components_of_long_chain_and_star_graph(spark, as_if_large):
    chain = random.Random(4).sample(range(200), 200)
    links = [(max(pair), min(pair)) for pair in runs(chain, 2)]
    links += [(999, leaf) for leaf in range(300, 400)]
    result_df = find_connected_components(
        spark.createDataFrame(links, "node BIGINT, parent BIGINT")
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 999]
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)
