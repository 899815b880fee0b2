import duckdb
import pytest

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from ledgerloom.sources.tables import table_path
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.firmest_phrases, queries_sql.TOP_COLLOCATIONS),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.near_copy_vectors, queries_sql.NEAR_DUPLICATE_VECTORS),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.rule_verdicts, queries_sql.HOST_RULE_RESULTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, sample_folder, report, sql):
    connection = duckdb.connect()
    for name in (*CORPUS_SCHEMAS, "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(sample_folder, name)}'"
        )
    result_df = report(spark, sample_folder)
    expected = connection.sql(sql)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


@pytest.mark.parametrize(
    "report",
    [
        queries.quality_scores,
        queries.near_copy_groups,
        queries.pseudonymised_texts,
        queries.rule_verdicts,
        queries.token_lengths,
        queries.source_mix,
        queries.likeness_to_benchmark,
    ],
)
def test_report_returns_one_row_per_document(spark, sample_folder, report):
    docs = read_corpus_table(spark, sample_folder, "documents")
    assert collect_sorted_rows(
        report(spark, sample_folder), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
