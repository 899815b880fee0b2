import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import bloom
from ledgerloom.llm.collocations import find_collocations, score_phrases
from ledgerloom.llm.frequent_phrases import PhraseSearchConfig, mine_phrases
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_texts,
    generate_text,
    runs,
)


def count_phrases(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            for n_words in range(1, max_words + 1):
                ngrams = runs(re.findall(r"[^ \t]+", segment), n_words)
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force(rows, min_count, limit):
    for lang, counts in count_phrases(rows, 4).items():
        total_words = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        candidates = {
            ngram: n for ngram, n in counts.items() if len(ngram) > 1 and n >= min_count
        }
        subsumed = {
            subphrase
            for phrase, n in candidates.items()
            for size in range(2, len(phrase))
            for subphrase in runs(phrase, size)
            if 100 * n >= 80 * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            n = counts[phrase]
            split_counts = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            scores = [2_000_000 * n // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (" ".join(phrase), n, *weakest_split, total_words, min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:limit], start=1)
        )


def corpus():
    rng = random.Random(5)
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ", ",
        ".",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
    ]
    vocabulary = [
        "New York",
        "a",
        "A",
        "b",
        "É",
        "é",
        "～",
        "😀",
        "of the",
        "x y",
        "(c)",
    ]
    mixed_texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        for _ in range(120)
    ]
    rows = [*make_edge_case_texts(), *enumerate(mixed_texts), (1, "la " * 500)]
    return [(*row, rng.choice(["en", "en", "de", None, "und", ""])) for row in rows]


@pytest.mark.parametrize(("min_count", "limit"), [(3, 2000), (12, 7)])
def test_edge_cases_match_brute_force(spark, as_if_large, min_count, limit):
    rows = corpus()
    result_df = find_collocations(
        documents(spark, rows, clashing=True), min_count, limit=limit
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force(rows, min_count, limit)
    )


@pytest.mark.parametrize(
    ("search", "n_passes"),
    [
        pytest.param(
            PhraseSearchConfig(sample_share=1.0), 1, id="the sample proposes everything"
        ),
        pytest.param(PhraseSearchConfig(sample_share=0.3), 2, id="the border fails"),
        pytest.param(
            PhraseSearchConfig(sample_share=0.0, lookahead=1),
            4,
            id="each border fails in turn",
        ),
        pytest.param(
            PhraseSearchConfig(sample_share=0.0, lookahead=2),
            3,
            id="two words at a time",
        ),
        pytest.param(
            PhraseSearchConfig(sample_share=0.5, filter_words=1),
            1,
            id="the filter overflows",
        ),
    ],
)
def test_mined_phrases_are_independent_of_search_config(spark, search, n_passes):
    rows = [(doc_id, text or "", lang or "und") for doc_id, text, lang in corpus()]
    result = mine_phrases(documents(spark, rows).select("lang", "text"), 8, 4, search)
    expected = [
        (lang, " ".join(phrase), len(phrase), n)
        for lang, counts in count_phrases(rows, 4).items()
        for phrase, n in counts.items()
        if n >= 8
    ]
    assert_same_rows(collect_sorted_rows(result.phrases), expected)
    assert [n > 0 for n in result.failures] == [True] * (n_passes - 1) + [False]


def test_phrases_subsume_subphrases_and_do_not_span_punctuation(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(rng, 5)} Hong Kong Island. Ferry {generate_text(rng, 5)}")
        for n in range(40)
    ]
    result_df = find_collocations(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [
        ("und", 1, "hong kong island", 40, 40, 40, 560, 1_000_000)
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [("a", 1, large_count + 1), ("b", 1, large_count), ("a b", 2, large_count)]
    phrases_df = spark.createDataFrame(
        counts, "phrase STRING, n_words INT, frequency BIGINT"
    )
    scored_df = score_phrases(
        phrases_df.withColumn("lang", F.lit("en")), Fraction(4, 5)
    )
    assert collect_sorted_rows(scored_df, "phrase", "score") == [("a b", 999_999)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).select(F.xxhash64("id").alias("hash"), "id")
    bloom_filter = bloom.build_filter(hashes_df.where("id < 20000").select("hash"))
    matches = bloom.might_contain(
        bloom_filter, hashes_df.orderBy("id").toArrow()["hash"].to_numpy()
    )
    assert matches[:20_000].all() and np.mean(matches[20_000:]) < 0.02


def test_input_without_words_returns_no_rows(spark):
    assert find_collocations(documents(spark, [])).collect() == []
    assert (
        find_collocations(documents(spark, [(1, None), (2, " .")]), 1).collect() == []
    )
