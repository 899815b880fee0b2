import random

import pytest

import corpus_pipeline
from ledgerloom.llm.documents import DOCUMENT_COLUMNS
from ledgerloom.llm.tables import read_corpus_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts, generate_text


def test_pipeline_filters_low_quality_and_benchmark_text_and_retains_most_clean_documents(
    spark, sample_folder
):
    mixed_df = corpus_pipeline.run(spark, sample_folder)
    texts = dict(collect_sorted_rows(mixed_df.where("epoch = 0"), "doc_id", "text"))
    labels = collect_sorted_rows(read_corpus_table(spark, sample_folder, "labels"))
    benchmark_items = collect_sorted_rows(
        read_corpus_table(spark, sample_folder, "benchmark"), "text"
    )
    low_quality_retained = [
        doc_id in texts for doc_id, quality, _ in labels if not quality
    ]
    clean_retained = [
        doc_id in texts for doc_id, quality, toxic in labels if quality and not toxic
    ]
    assert sum(low_quality_retained) <= 0.05 * len(low_quality_retained) and sum(
        clean_retained
    ) > 0.7 * len(clean_retained)
    assert len(set(texts.values())) == len(texts)
    assert not any(
        item in text for (item,) in benchmark_items for text in texts.values()
    )


def test_stages_remove_detected_duplicates_and_contamination(spark, sample_folder):
    rng = random.Random(11)
    body = generate_text(rng, 200)
    boilerplate = generate_text(rng, 8)
    other_body = generate_text(rng, 50)
    benchmark_item = read_corpus_table(spark, sample_folder, "benchmark").first().text
    texts = [f"{body}\n{boilerplate}"] * 2 + [
        f"{body} more",
        f"{boilerplate}\n{other_body}",
        benchmark_item,
    ]
    docs = documents(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id"), (6, None)]
    )

    def run_stage(stage):
        return stage(spark, docs, sample_folder)

    docs = run_stage(corpus_pipeline.strip_repeated_lines)
    assert (
        collect_sorted_rows(docs.where("doc_id IN (1, 3)"), "text", "n_chars")
        == [(other_body, len(other_body))] * 2
    )
    docs = run_stage(corpus_pipeline.keep_one_of_near_copies)
    assert collect_sorted_rows(docs, "doc_id") == [(0,), (3,), (4,), (6,), (None,)]
    docs = run_stage(corpus_pipeline.drop_contaminated)
    assert collect_sorted_rows(docs, "doc_id") == [(0,), (3,), (6,), (None,)]


def test_line_dedup_drops_near_duplicates_but_only_strips_quoted_lines(
    spark, sample_folder
):
    rng = random.Random(12)
    base_lines = [generate_text(rng, 20) for _ in range(10)]
    unique_line = generate_text(rng, 60)
    texts = [
        "\n".join(lines)
        for lines in (
            base_lines,
            [*base_lines[1:], "changed line"],
            [*base_lines[:3], unique_line],
        )
    ]
    docs = documents(spark, list(enumerate(texts)))
    deduped_df = corpus_pipeline.strip_repeated_lines(spark, docs, sample_folder)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, unique_line),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_folder, name, stage):
    result_df = stage(
        spark, documents(spark, make_edge_case_texts(), clashing=True), sample_folder
    )
    added_columns = ["epoch", "size"] if name == "source_mixing" else []
    assert result_df.columns == [*DOCUMENT_COLUMNS, *added_columns]
    output_rows = set(collect_sorted_rows(result_df, "doc_id", "text"))
    input_rows = make_edge_case_texts()
    assert output_rows and {doc_id for doc_id, _ in output_rows} <= {
        doc_id for doc_id, _ in input_rows
    }
    if name in ("line_dedup", "jaccard_join", "decontamination"):
        assert {
            max(input_rows, key=lambda row: len(row[1] or "")),
            (2**62, "z"),
        } <= output_rows
    if name in ("quality_classifier", "jaccard_join"):
        assert output_rows <= set(input_rows)
    if name == "decontamination":
        assert output_rows == set(input_rows)
    assert stage(spark, documents(spark, []), sample_folder).collect() == []
