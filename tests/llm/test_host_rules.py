import random
import statistics
from collections import Counter

import pytest

from ledgerloom.llm.host_rules import apply_host_rules, extract_domain, fit_prior
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    runs,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(tokens, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(runs(tokens, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_metrics_match_brute_force_and_null_hosts_use_base_rules_only(spark):
    rows = make_edge_case_texts()
    result_df = apply_host_rules(documents(spark, rows, clashing=True))
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    actual = collect_sorted_rows(
        result_df, "doc_id", *METRIC_COLUMNS, "kept", "host_failure_rate"
    )
    assert_same_rows(actual, [(*row, not row[-1], None) for row in expected])


def test_drops_passing_pages_of_spam_host_but_not_of_small_sample_host(
    spark, as_if_large
):
    rng = random.Random(5)
    page_counts = {f"fine{n}": (n % 5, 30) for n in range(30)} | {
        "spam": (90, 10),
        "small": (2, 1),
    }
    rows = [
        (
            0,
            generate_text(rng, 5 if i < n_bad else 80),
            None,
            f"https://WWW.{host}.example/{i}",
        )
        for host, (n_bad, n_good) in page_counts.items()
        for i in range(n_bad + n_good)
    ]
    result_df = apply_host_rules(documents(spark, rows), extract_domain("source"))
    assert (
        collect_sorted_rows(result_df.where("NOT base_failed AND NOT kept"), "host")
        == [("spam.example",)] * 10
    )
    assert result_df.where("kept").count() == 30 * 30 + 1


def test_smoothed_rates_and_filter_decisions_match_reference(spark, as_if_large):
    rng, rows = random.Random(7), []
    for host in range(40):
        failure_prob = rng.betavariate(2, 3)
        for _ in range(rng.randrange(1, 25)):
            rows.append(
                (
                    len(rows),
                    generate_text(rng, 5 if rng.random() < failure_prob else 60),
                    None,
                    str(host),
                )
            )
    failed = {doc_id: brute_force(text)[-1] for doc_id, text, *_ in rows}
    n_pages = Counter(host for *_, host in rows)
    n_failed = Counter(host for doc_id, *_, host in rows if failed[doc_id])
    raw_rates = [n_failed[host] / n for host, n in n_pages.items()]
    mean = statistics.mean(raw_rates)
    mean_inverse_size = statistics.mean(1 / n for n in n_pages.values())
    strength = (1 - mean_inverse_size) / (
        statistics.variance(raw_rates) / mean / (1 - mean) - mean_inverse_size
    ) - 1
    smoothed_rates = {
        h: (n_failed[h] + mean * strength) / (n + strength) for h, n in n_pages.items()
    }

    result_df = apply_host_rules(documents(spark, rows))
    assert dict(
        collect_sorted_rows(result_df, "host", "host_failure_rate")
    ) == pytest.approx(smoothed_rates)
    expected_kept = {
        doc_id: not failed[doc_id] and smoothed_rates[host] <= 0.5
        for doc_id, *_, host in rows
    }
    assert dict(collect_sorted_rows(result_df, "doc_id", "kept")) == expected_kept
    assert min(smoothed_rates.values()) < 0.5 < max(smoothed_rates.values())


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(6)
    sizes = [rng.randrange(1, 60) for _ in range(5000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    mean, strength = fit_prior(
        spark.createDataFrame(hosts, "n_documents BIGINT, n_failed BIGINT")
    )
    assert 0.19 < mean < 0.21 and 8 < strength < 12


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [])).collect() == []
