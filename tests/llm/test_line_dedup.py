from collections import defaultdict

import pytest

from ledgerloom.llm.documents import WHITE_SPACE
from ledgerloom.llm.line_dedup import drop_repeated_lines
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    id_order,
    lower,
    make_edge_case_texts,
)


def brute_force(rows, min_documents):
    def normalize(line):
        return lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or doc_id == min(doc_ids_by_line[normalize(line)], key=id_order)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents", [2, 5])
def test_matches_brute_force_on_edge_cases(spark, as_if_large, min_documents):
    rows = make_edge_case_texts()
    deduped_df = drop_repeated_lines(
        documents(spark, rows, clashing=True), min_documents
    )
    actual = collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, brute_force(rows, min_documents))
    assert_extra_columns_preserved(deduped_df)


def test_only_ascii_case_and_whitespace_are_ignored(spark):
    lines = [
        "Éclair au café",
        " ÉCLAIR AU CAFé\r",
        "éclair au café",
        "Éclair au café\u00a0",
    ]
    deduped_df = drop_repeated_lines(documents(spark, list(enumerate(lines))))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_dropped") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert "Python" not in get_executed_plan(
        deduped_df
    ) and "InArrow" not in get_executed_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
