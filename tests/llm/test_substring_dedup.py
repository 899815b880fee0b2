import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import exact_repeats, substring_dedup, tally
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.words import FastTokenizedTexts
from ledgerloom.workspace import settled
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_texts,
    generate_text,
    runs,
    words,
)


def brute_force(rows, length):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        tokens, removed, seen = words(text), set(), set()
        for start, ngram in enumerate(runs(tokens, length)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id or ngram in seen:
                removed.update(range(start, start + length))
            seen.add(ngram)
        yield doc_id, len(tokens), len(removed), [
            w for idx, w in enumerate(tokens) if idx not in removed
        ]


def assert_matches_brute_force(spark, rows, length):
    deduped_df = remove_repeated_passages(documents(spark, rows, clashing=True), length)
    actual = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert_same_rows(
        [(*row[:3], words(row[3])) for row in actual], brute_force(rows, length)
    )


@pytest.mark.parametrize("length", [1, 7, 20])
def test_matches_brute_force_on_edge_cases(spark, length):
    assert_matches_brute_force(spark, make_edge_case_texts(length), length)


@pytest.mark.parametrize(("length", "hash_bits"), [(20, 14), (7, 4)])
def test_frequent_hash_collisions_do_not_affect_results(
    spark, monkeypatch, length, hash_bits
):
    monkeypatch.setattr(tally.Shards, "coarse_mask", -1 << 64 - hash_bits)
    monkeypatch.setattr(exact_repeats, "_LANE_BYTES", 50_000)
    assert_matches_brute_force(spark, make_edge_case_texts(hash_bits), length)


def test_salting_splits_duplicate_passages_into_small_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_repeats, "_LANE_BYTES", 100)
    passages_df = spark.createDataFrame(
        [(n, 0, 0, 0, "a b c d e") for n in range(1000)], exact_repeats.PASSAGES
    )
    group_sizes_df = (
        exact_repeats._assign_salted_buckets(passages_df, 4)
        .groupBy("bucket", "lane")
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 30
    repeats_df = exact_repeats.find_exact_repeats(passages_df, 3, 4)
    assert_same_rows(
        collect_sorted_rows(repeats_df, "doc_id", "start", "end"),
        [(n, 0, 5) for n in range(1, 1000)],
    )


def test_multi_stage_count_aggregation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tally, "_FAN_OUT", 3)
    assert_matches_brute_force(spark, make_edge_case_texts(), 7)


def test_shuffled_row_count_scales_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(tally, "_FAN_OUT", 12)
    shared_keys = np.arange(-500, 500) << 54
    shards = tally.Shards(spark.range(5000), F.col("id"), 144 * 4 * 2**20)
    repeats_df = shards.repeated(
        lambda _, make_tally=tally.Tally.of: make_tally(shared_keys, shared_keys)
    )
    assert repeats_df.count() <= 12 * shards.count


def test_detects_duplicates_at_every_block_offset(spark):
    rng, rows = random.Random(1), []
    for offset in range(21):
        for size in (19, 20):
            passage = generate_text(rng, size)
            for prefix_length in (offset, rng.randrange(21)):
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(rng, prefix_length)} {passage} {generate_text(rng, prefix_length % 3)}",
                    )
                )
    assert_matches_brute_force(spark, rows, 20)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e"), (2, " x\ta b  c d\ny\n\nc d e\n"), (3, "b c d")]
    deduped_df = remove_repeated_passages(documents(spark, rows), 3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "removed") == [
        (1, "a b c d e", []),
        (2, " x\ty\n\n", [{"start": 1, "end": 5}, {"start": 6, "end": 9}]),
        (3, "", [{"start": 0, "end": 3}]),
    ]


def test_three_search_passes_reuse_one_text_shuffle(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        substring_dedup, "settled", lambda df: captured_dfs.append(df) or settled(df)
    )
    remove_repeated_passages(documents(spark, [(1, "a b c d e"), (2, "b c d")]), 3)
    (passages_df,) = captured_dfs
    assert get_executed_plan(passages_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_matches_brute_force(spark, rows, 20)


def test_tally_serialization_is_compact_and_round_trips():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 1000) & -1 << 24
    extremes = tally.Tally.of(np.array([-1, 1]), np.array([-(2**63), 2**63 - 1]))
    zeros = tally.Tally(*np.zeros((3, 2), np.int64))
    tallies = [tally.Tally.of(keys, np.arange(1000) % 10), extremes, zeros]
    payloads = [
        tally._serialize_entries(entries, np.zeros(len(entries.keys)))[1][0]
        for entries in tallies
    ]
    assert len(payloads[0]) < 8 * len(keys)
    deserialized, sizes = tally._deserialize_entries(pa.table({"entries": payloads}))
    assert np.array_equal(deserialized, np.concatenate(tallies, axis=1)) and sizes == [
        1000,
        2,
        2,
    ]


def test_fast_word_hashes_use_every_byte_and_ignore_adjacent_bytes():
    vocabulary = {
        "a" * n + char + "a" * m
        for n in range(20)
        for m in range(20)
        for char in "a\0é"
    }
    tokenized = FastTokenizedTexts(
        pa.array([" ".join(sorted(vocabulary)), "\t\n".join(sorted(vocabulary)[::-1])])
    )
    assert len(set(tokenized.hashes)) == len(vocabulary)
    assert np.array_equal(tokenized.hashes, tokenized.hashes[::-1])
