"""Tests for operator options and data shapes not covered by the query tests."""

import json
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import (
    artifacts,
    network,
    ranking,
    scans,
    similarity,
    traversal,
    watchlist,
)
from ledgerloom.operators.activity import typed
from ledgerloom.operators.ledger import extract_payments
from ledgerloom.session import ROWS_PER_SLICE_SETTING, temporary_settings
from tests.helpers import (
    address,
    at,
    get_executed_plan,
    page,
    collect_sorted_rows,
    table,
    tx_hash,
)


def create_payments_df(spark, transfers):
    rows = [
        {
            "from_address": address(sender),
            "to_address": address(receiver),
            "time_stamp": str(timestamp),
        }
        | {"tx_hash": tx_hash(i), "value_raw": "1"}
        for i, (sender, receiver, timestamp) in enumerate(transfers)
    ]
    return extract_payments(typed(table(spark, "activity", rows)))


@pytest.fixture
def jobs_run(spark, request):
    """Yield a callable that returns the number of Spark jobs the test has started so far."""
    sc = spark.sparkContext
    sc.setJobGroup(request.node.name, "")
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(request.node.name))
    sc.setJobGroup("", "")


def test_missing_columns_default_to_zero_and_extra_columns_pass_through(spark):
    (row,) = typed(
        spark.createDataFrame([("Kept", 7)], "note STRING, block_number INT")
    ).collect()
    assert (row.note, row.block_number, row.epoch_s, row.value_wei) == (
        "Kept",
        7,
        0,
        "0",
    )


def test_paginate_respects_sort_order_page_size_and_max_pages(spark):
    records_df = typed(
        table(spark, "activity", [{"block_number": block} for block in "53x19"])
    )
    pages_df = ranking.paginate(records_df, sort="desc", page_size=2, max_pages=2)
    expected = [(1, 1, 9), (1, 2, 5), (2, 1, 3), (2, 2, 1)]
    assert (
        collect_sorted_rows(pages_df, "page_no", "position", "block_number") == expected
    )
    with pytest.raises(ValueError, match="sort"):
        ranking.paginate(records_df, sort="sideways")


def test_paginate_and_scan_round_trip(spark):
    blocks = [i * 7 % 11 for i in range(9)]
    records_df = typed(
        table(spark, "activity", [{"block_number": str(n)} for n in blocks])
    )
    pages = defaultdict(list)
    for row in ranking.paginate(records_df, page_size=2).orderBy("position").collect():
        pages[row.page_no].append({"blockNumber": row.block_number})
    api_pages_df = table(
        spark, "api_pages", [page(1, *page_entry) for page_entry in pages.items()]
    )
    scanned_df = scans.extract_scanned_records(
        table(spark, "runs", [{}]), scans.classify_replies(api_pages_df), api_pages_df
    )
    assert collect_sorted_rows(typed(scanned_df), "position", "block_number") == [
        *enumerate(sorted(blocks), 1)
    ]


def test_metadata_includes_generation_timestamp_when_provided(spark):
    schema = "chain_name STRING, tx_count BIGINT, image_cid STRING, data_cid STRING"
    metadata_df = artifacts.with_metadata(
        spark.createDataFrame([(None, -3, "i", "d")], schema), at(0)
    )
    traits = json.loads(metadata_df.first().metadata_json)["attributes"]
    assert [trait["value"] for trait in traits] == [
        "Unknown",
        0,
        "d",
        "2025-02-01T00:00:00Z",
    ]


def test_connected_components_converge_in_few_jobs_on_chain_and_star(spark, jobs_run):
    chain = [(i, i + 1, 1) for i in range(2000)]
    star = [(5000, 5000 + i, 1) for i in range(1000)]
    clusters_df = network.find_connected_components(
        create_payments_df(spark, [*chain, *star, (9000, 9000, 1)])
    )
    sizes_df = clusters_df.groupBy("cluster_id", "cluster_size").count()
    assert collect_sorted_rows(sizes_df) == [
        (address(n), size, size) for n, size in [(0, 2001), (5000, 1000), (9000, 1)]
    ]
    assert jobs_run() < 200


def test_fund_trails_respect_time_order_and_converge_in_few_jobs(spark, jobs_run):
    chain = [(i, i + 1, 1 if i == 1500 else 10 + i // 2) for i in range(2000)]
    origins_df = spark.createDataFrame(
        [(1, address(0))], "chain_id BIGINT, origin STRING"
    )
    trails_df = network.fund_trails(
        create_payments_df(spark, [*chain, (7, 0, 99)]), origins_df
    )
    expected = [
        (address(receiver), timestamp) for _, receiver, timestamp in chain[:1500]
    ]
    assert collect_sorted_rows(trails_df, "address", "first_epoch_s") == expected
    assert jobs_run() < 400


def test_shortcuts_keep_hop_counts_exact_on_a_ring_with_a_chord(spark):
    ring = [(node, (node + 1) % 300) for node in range(300)]
    edges_df = spark.createDataFrame([*ring, (40, 200)], "node BIGINT, target BIGINT")
    hops_df = traversal.compute_min_hops(
        edges_df.select("node").where("node = 0"), edges_df
    )
    assert dict(hops_df.collect()) == {
        node: node if node < 200 else node - 159 for node in range(300)
    }


def test_hop_counts_stay_exact_with_large_visited_set(spark):
    tree_edges = [(node // 4, node) for node in range(1, 64)]
    back_edges = [(node, node // 16) for node in range(1, 64)]
    edges_df = spark.createDataFrame(
        tree_edges + back_edges, "node BIGINT, target BIGINT"
    )
    with temporary_settings(spark, {ROWS_PER_SLICE_SETTING: "3"}):
        hops = dict(
            traversal.compute_min_hops(
                edges_df.select("node").where("node = 0"), edges_df
            ).collect()
        )
    assert hops == {node: (node.bit_length() + 1) // 2 for node in range(64)}


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(5)
    counterparties = {
        address(i): {"hub", *(str(int(rng.paretovariate(0.8))) for _ in range(i % 25))}
        for i in range(120)
    }
    rows = [
        {"account": account, "to_address": counterparty}
        for account in counterparties
        for counterparty in counterparties[account]
    ]
    pairs_df = similarity.find_similar_pairs(
        typed(table(spark, "activity", rows)), threshold, 3
    )
    assert collect_sorted_rows(pairs_df, "account_a", "account_b", "n_shared") == [
        (a, b, len(counterparties[a] & counterparties[b]))
        for a, b in combinations(
            [
                account
                for account in counterparties
                if len(counterparties[account]) >= 3
            ],
            2,
        )
        if len(counterparties[a] & counterparties[b])
        >= threshold * len(counterparties[a] | counterparties[b])
    ]


def test_slices_past_the_last_page_are_not_shuffled(spark):
    records_df = spark.range(2000).selectExpr(
        "id AS seq", "id * 7 % 2000 AS block_number"
    )
    with temporary_settings(spark, {ROWS_PER_SLICE_SETTING: "50"}):
        pages_df = ranking.paginate(records_df, by=(), page_size=5, max_pages=2)
    assert sorted(collect_sorted_rows(pages_df, "block_number")) == [
        (block,) for block in range(10)
    ]
    pre_shuffle_plan = get_executed_plan(pages_df).partition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("Filter .*_carried__before", pre_shuffle_plan)


def test_runs_for_skewed_account_are_distributed_across_tasks(spark):
    records_df = typed(table(spark, "activity", [{"from_address": address(1)}] * 400))
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, shuffle_conf):
        selected_df = watchlist.select_requested(
            records_df, table(spark, "runs", [{}] * 30)
        )
        tasks_df = selected_df.select(F.spark_partition_id().alias("task"))
        rows_per_task = dict(collect_sorted_rows(tasks_df.groupBy("task").count()))
    assert (
        sum(rows_per_task.values()) == 400 * 30
        and max(rows_per_task.values()) < 200 * 30
    )


def test_traversal_shuffles_edges_once_and_splits_high_degree_nodes(spark):
    edges_df = spark.range(300).selectExpr(
        "id % 2 * id AS node", "id + 1 AS target", "1 AS link"
    )
    settings = {
        ROWS_PER_SLICE_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings), traversal._prepartitioned_edge_join(
        edges_df
    ) as join_outgoing_edges:
        joined_df = join_outgoing_edges(spark.range(1).toDF("node")).withColumn(
            "task", F.spark_partition_id()
        )
        plan_above_edge_scan = get_executed_plan(joined_df).partition(
            "InMemoryTableScan"
        )[0]
        tasks = collect_sorted_rows(joined_df, "task")
    assert (
        "SortMergeJoin" in plan_above_edge_scan
        and "Exchange" not in plan_above_edge_scan
    )
    assert len(tasks) == 150 and len(set(tasks)) > 2
