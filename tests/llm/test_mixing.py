import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from ledgerloom.session import temporary_settings
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_texts,
    words,
)

SOURCES = ["B", "a", "a", "a", "a", "b", "é", "src10", "src9", None]
WEIGHTS = {"B": 5, "a": 2, "b": 1, "empty": 5, "src10": 2, "src9": 1, "é": 5, None: 2}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    doc_rows = [
        (i, text, None, rng.choice(SOURCES), len(words(text)))
        for i, text in make_edge_case_texts()
    ]
    return [*doc_rows, (9000, None, None, "empty", None)]


def brute_force_targets(sizes):
    budget, targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            s: budget * WEIGHTS[s] / sum(WEIGHTS[other] for other in uncapped)
            for s in uncapped
        }
        capped = {s: 2 * sizes[s] for s in uncapped if shares[s] > 2 * sizes[s]}
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())


def build_mix_plan(docs, seed=0):
    sized_df = docs.withColumn("size", F.col("n_chars"))
    return plan_mix(sized_df, assign_cyclic_weights(docs, (5, 2, 1)), seed=seed)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_large, rows):
    assert (
        dict(
            collect_sorted_rows(
                assign_cyclic_weights(documents(spark, rows), (5, 2, 1))
            )
        )
        == WEIGHTS
    )


def test_every_source_gets_exactly_its_budget(spark, as_if_large, rows):
    plan_df = build_mix_plan(documents(spark, rows, clashing=True))
    sizes = Counter()
    allocated = Counter()
    truncated_counts = Counter()
    for *_, source, size in rows:
        sizes[source] += size or 0
    targets = brute_force_targets(sizes)
    actual = collect_sorted_rows(
        plan_df, "source", "size", "source_size", "target", "taken"
    )
    for source, size, source_size, target, n_taken in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= n_taken <= 2 * (size or 0)
        allocated[source] += n_taken
        truncated_counts[source] += bool(size and n_taken % size)
    assert len(actual) == len(rows) and max(truncated_counts.values()) <= 1
    assert all(abs(allocated[source] - targets[source]) <= 0.5 for source in sizes)
    assert_extra_columns_preserved(plan_df)


def test_document_allocations_match_sequential_reference(spark, as_if_large, rows):
    docs, sizes = documents(spark, rows), Counter()
    sort_keys = [
        F.shiftrightunsigned(F.xxhash64("doc_id", "n_chars", F.lit(0)), 1),
        "doc_id",
    ]
    ordered_rows = [
        (row.doc_id, row.source, row.n_chars or 0)
        for row in docs.orderBy(*sort_keys).collect()
    ]
    for _, source, size in ordered_rows:
        sizes[source] += size
    remaining = {
        s: int(target + Fraction(1, 2))
        for s, target in brute_force_targets(sizes).items()
    }
    allocated = [0] * len(ordered_rows)
    while any(remaining.values()):
        for idx, (_, source, size) in enumerate(ordered_rows):
            amount = min(size, remaining[source])
            allocated[idx] += amount
            remaining[source] -= amount
    expected = [
        (doc_id, source, n)
        for (doc_id, source, _), n in zip(ordered_rows, allocated, strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(build_mix_plan(docs), "doc_id", "source", "taken"), expected
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [(n, None, None, "a", 10) for n in range(200)])
    baseline = collect_sorted_rows(build_mix_plan(docs), "doc_id", "taken")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_sorted_rows(build_mix_plan(docs.repartition(5)), "doc_id", "taken")
            == baseline
        )
    assert (
        collect_sorted_rows(build_mix_plan(docs, seed=1), "doc_id", "taken") != baseline
    )


def test_mixed_texts_are_prefixes_with_allocated_word_counts(spark, rows):
    docs = documents(spark, rows, clashing=True)
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    originals, total = defaultdict(list), 0
    for doc_id, text, *_ in rows:
        originals[doc_id].append(text or "")
    for doc_id, text, epoch, size in collect_sorted_rows(
        mixed_df, "doc_id", "text", "epoch", "size"
    ):
        assert len(words(text)) == size > 0 and epoch in (0, 1)
        assert any(original.startswith(text) for original in originals[doc_id])
        total += size
    assert total == pytest.approx(
        1.5 * sum(row[-1] or 0 for row in rows), abs=len(WEIGHTS) / 2
    )


def test_unweighted_source_is_excluded_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, "a b", None, "wanted"), (2, "c d e f", None, "other")])
    weights_df = spark.createDataFrame(
        [("wanted", 1.0)], "source STRING, weight DOUBLE"
    )
    assert collect_sorted_rows(mix_documents(docs, weights_df), "doc_id", "epoch") == [
        (1, 0),
        (1, 1),
    ]
    assert build_mix_plan(docs.limit(0)).collect() == []
