"""Validate sketches against exact results and evaluate models on held-out data."""

from collections import Counter
from datetime import timedelta
from itertools import product
from math import log
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.models import segments
from ledgerloom.models.failure_risk import FailureModel, prepare_model_input
from ledgerloom.models.gas_forecast import forecast_week
from ledgerloom.operators import sketches
from ledgerloom.operators.activity import typed
from ledgerloom.operators.ledger import extract_priced_transactions
from ledgerloom.queries import insights
from ledgerloom.queries.inputs import read_typed_activity
from tests.brute_force import basics as b
from tests.brute_force import ledger
from tests.helpers import assert_same_rows, collect_sorted_rows

TRAINING_CUTOFF = insights.LEARN_UNTIL


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_addresses_are_within_five_percent(spark, folder):
    dated_rows = [r for r in b.activity(b.Tables(folder)) if r.is_dated]
    rows_by_period = ledger.group_by_key(ledger.key_by_period(dated_rows))
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            insights.approx_distinct_addresses(spark, folder)
        )
    }
    assert estimates.keys() == rows_by_period.keys()
    for key, rows in rows_by_period.items():
        exact_count = len(
            {address for r in rows for address in (r.sender, r.receiver) if address}
        )
        assert estimates[key] == (
            len(rows),
            pytest.approx(exact_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    groups = b.group_by(
        ledger.get_payments(b.Tables(folder)), lambda r: (r.chain_id, r.feed)
    )
    rows = collect_sorted_rows(insights.approx_amount_quantiles(spark, folder))
    assert {row[:3] for row in rows} == {
        (*key, p) for key in groups for p in (25, 50, 90, 99)
    }
    for chain_id, feed, percentile, n, value in rows:
        amounts = sorted(r.eth for r in groups[chain_id, feed])
        ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
        assert n == len(amounts)
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1


def test_frequent_addresses_include_all_heavy_hitters(spark, folder):
    rows = b.activity(b.Tables(folder))
    exact_counts = Counter(
        (r.chain_id, a) for r in rows for a in (r.sender, r.receiver) if a
    )
    totals = Counter(chain_id for chain_id, _ in exact_counts.elements())
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(insights.frequent_addresses(spark, folder))
    }
    assert heavy_hitters.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.01 * totals[key[0]]
    }
    for key, (estimate, total) in heavy_hitters.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.008 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    raw_df = spark.range(100_000, numPartitions=7).selectExpr(
        "1L AS chain_id",
        "'86400' AS time_stamp",
        "concat('sender', id) AS from_address",
        """CASE WHEN id % 1000 < 20 THEN 'one percent' WHEN id % 1000 < 35 THEN 'too rare'
            ELSE concat('receiver', id) END AS to_address""",
    )
    heavy_hitters_df = sketches.find_heavy_hitters(typed(raw_df))
    assert collect_sorted_rows(heavy_hitters_df) == [
        (1, "one percent", pytest.approx(2000, abs=400), 200_000)
    ]
    estimates_df = sketches.estimate_active_addresses(
        sketches.build_daily_address_sketches(typed(raw_df))
    )
    assert (
        collect_sorted_rows(estimates_df, "n_addresses")
        == [(pytest.approx(196_502, rel=0.05),)] * 3
    )


def test_failure_model_scores_every_holdout_transaction(spark, folder, sample_folder):
    scores = collect_sorted_rows(insights.predict_failed_transactions(spark, folder))
    holdout_rows = [
        r
        for r in ledger.transfers(b.Tables(folder))
        if r.is_dated and r.ts >= TRAINING_CUTOFF
    ]
    labels = {
        r.seq: {"0": False, "1": True}.get(r.is_error)
        for r in holdout_rows
        if r.feed == "txlist"
    }
    assert sorted((seq, did_fail) for seq, _, did_fail in scores) == sorted(
        labels.items()
    )
    assert all(0 <= probability <= 1 for _, probability, _ in scores)
    if folder == sample_folder:
        failure_scores, success_scores = (
            [p for _, p, did_fail in scores if did_fail is label]
            for label in (True, False)
        )
        assert (
            mean(
                (pos > neg) + (pos == neg) / 2
                for pos, neg in product(failure_scores, success_scores)
            )
            > 0.85
        )


def test_reloaded_model_reproduces_scores_without_label_leakage(
    spark, sample_folder, output
):
    activity_df = read_typed_activity(spark, sample_folder)
    model = FailureModel.fit(prepare_model_input(activity_df))
    model.save(output)
    masked_df = activity_df.withColumns(
        {"is_error": F.lit("1"), "gas_used": F.lit("0")}
    )
    scored_df = FailureModel.load(spark, output).score(prepare_model_input(masked_df))
    expected = collect_sorted_rows(
        model.score(prepare_model_input(activity_df)), "seq", "failure_probability"
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, "seq", "failure_probability"), expected
    )


def test_forecast_beats_median_baseline_without_lookahead(spark, sample_folder):
    rows = collect_sorted_rows(insights.forecast_gas_price(spark, sample_folder))
    priced_rows = [
        r
        for r in ledger.get_priced_transactions(b.Tables(sample_folder))
        if int(r.gas_price) > 0
    ]
    train_by_chain = b.group_by(
        (r for r in priced_rows if r.ts < TRAINING_CUTOFF), lambda r: r.chain_id
    )
    hours = [TRAINING_CUTOFF + timedelta(hours=hour) for hour in range(168)]
    assert {row[:3] for row in rows} == {
        (c, hour, len(train_by_chain[c])) for c in train_by_chain for hour in hours
    }

    chain_id = max(train_by_chain, key=lambda chain: len(train_by_chain[chain]))
    forecast = {hour: wei for chain, hour, _, wei in rows if chain == chain_id}
    holdout_rows = [
        r
        for r in priced_rows
        if r.chain_id == chain_id
        and TRAINING_CUTOFF <= r.ts < TRAINING_CUTOFF + timedelta(days=7)
    ]
    baseline = median(int(r.gas_price) for r in train_by_chain[chain_id])
    errors = [
        log(forecast[r.ts.replace(minute=0, second=0)] / int(r.gas_price))
        for r in holdout_rows
    ]
    assert mean(map(abs, errors)) < 0.75 * mean(
        abs(log(baseline / int(r.gas_price))) for r in holdout_rows
    )

    train_df = extract_priced_transactions(
        read_typed_activity(spark, sample_folder)
    ).where(F.col("ts") < TRAINING_CUTOFF)
    assert_same_rows(
        collect_sorted_rows(forecast_week(train_df, TRAINING_CUTOFF)), rows
    )


def test_forecasts_are_finite_for_edge_case_prices(spark, odd_folder):
    forecasts = collect_sorted_rows(
        insights.forecast_gas_price(spark, odd_folder), "forecast_wei"
    )
    assert len(forecasts) == 3 * 168
    assert all(0 < wei < 1e30 for (wei,) in forecasts)


def cost(points, labels):
    clusters = (points[np.equal(labels, label)] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_account_features_match_brute_force(spark, folder):
    def compute_features(rows):
        feeds = ("txlistinternal", "tokentx", "tokennfttx")
        counts = [sum(r.feed == feed for r in rows) for feed in feeds]
        return [
            count / len(rows)
            for count in (*counts, sum(r.sender == r.account for r in rows))
        ]

    latest_records = [versions[-1] for versions in b.records(b.Tables(folder))]
    accounts = b.group_by(latest_records, lambda r: r.account).items()
    expected = [
        (account, len(rows), *compute_features(rows))
        for account, rows in accounts
        if len(rows) >= 20
    ]
    rows = collect_sorted_rows(insights.segment_accounts(spark, folder))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(3).random((8, 4)),
        np.array([[x, 0, 0, 0] for x in (0, 0.001, 0.01, 0.011, 0.03, 0.031, 1)]),
        np.array([[0.0, 0, 0, 0], [0, 0, 0, 0], [0, 1, 0, 0]]),
        np.zeros((3, 4)),
    ],
    ids=["scattered", "crowded", "two kinds", "all alike"],
)
def test_segments_are_near_optimal_and_independent_of_partitioning(spark, points):
    accounts_df = spark.createDataFrame(points.tolist(), list(segments.FEATURE_COLUMNS))
    rows, repartitioned_rows = (
        sorted(segments.with_segment(accounts_df.repartition(n)).collect())
        for n in (1, 5)
    )
    assert rows == repartitioned_rows
    optimal_cost = min(
        cost(points, (0, *labels))
        for labels in product(range(4), repeat=len(points) - 1)
    )
    assert (
        cost(np.array(rows)[:, :-1], [row.segment for row in rows])
        <= 1.2 * optimal_cost + 1e-15
    )
