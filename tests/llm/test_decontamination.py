import random

import pytest

from ledgerloom.llm.decontamination import WORD_PATTERN, find_contamination
from ledgerloom.llm.tables import CORPUS_SCHEMAS
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    lower,
    mutate_text,
    make_edge_case_texts,
    runs,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_positions", "item_ids", "contaminated")


def brute_force(rows, items, max_changed):
    item_ngrams = []
    for item_id, text in items:
        tokens = words(lower(text), WORD_PATTERN)
        item_ngrams += [
            (item_id, item_ngram)
            for item_ngram in runs(tokens, min(len(tokens), 10))
            if tokens
        ]
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = (
            words(lower(text), WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, ngram in item_ngrams:
            max_mismatches = max_changed if len(ngram) >= 8 else 0
            for i in range(len(tokens) - len(ngram) + 1):
                if (
                    tokens[i] != ngram[0]
                    and tokens[i + max_mismatches] != ngram[max_mismatches]
                ):
                    continue
                if (
                    sum(a != b for a, b in zip(tokens[i : i + 10], ngram, strict=False))
                    <= max_mismatches
                ):
                    hit_positions.update(range(i, i + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def make_edge_case_items(rows):
    rng = random.Random(2)
    excerpts = [
        words(text)[rng.randrange(5) :][: rng.randrange(1, 16)] for _, text in rows[:30]
    ]
    texts = [
        mutate_text(rng, ", ".join(tokens).upper(), rng.randrange(2))
        for tokens in excerpts
    ]
    items = list(
        enumerate([*texts, None, "", "?!", "again " * 12, "école ünï", texts[0]], 1)
    )
    return [*items, items[3], (None, "one two")]


def benchmark(spark, items):
    return spark.createDataFrame(items, CORPUS_SCHEMAS["benchmark"])


@pytest.mark.parametrize(
    ("max_changed", "broadcast_bytes"), [(0, 10**7), (0, 0), (1, 10**7)]
)
def test_edge_cases_match_brute_force(spark, as_if_large, max_changed, broadcast_bytes):
    rows = make_edge_case_texts()
    items = make_edge_case_items(rows)
    result_df = find_contamination(
        documents(spark, rows, clashing=True),
        benchmark(spark, items),
        max_changed_words=max_changed,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS),
        brute_force(rows, items, max_changed),
    )
    assert_extra_columns_preserved(result_df)
    plan = get_executed_plan(result_df)
    assert ("Broadcast" in plan) == bool(broadcast_bytes)
    assert "Python" not in plan and "InArrow" not in plan


def test_nine_word_overlap_with_longer_item_is_not_flagged(spark):
    docs_df = documents(
        spark, [(1, "a b c d e f g h i"), (2, "x B-c d e f g h i j. K x")]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [(7, "a b c d e f g h i j k l")])
    )
    expected = [(1, 9, [], [], False), (2, 12, [*range(1, 11)], ["7"], True)]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == expected


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = benchmark(spark, [(1, "a b")])
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df.limit(0)), *RESULT_COLUMNS
    ) == [(1, 2, [], [], False)]
