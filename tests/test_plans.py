"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from ledgerloom.plans.archive import store_parquet
from ledgerloom.queries.catalogue import QUERIES
from ledgerloom.queries.inputs import read_typed_activity
from ledgerloom.session import temporary_settings
from ledgerloom.sources.tables import read_table
from tests.helpers import get_executed_plan

JIT_LIMIT_BYTES = 8000


def get_explain_output(df, mode="formatted"):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    {
        "conform_activity": 0,
        "convert_amounts": 0,
        "count_export_lines": 0,
        "triage_send_logs": 0,
        "validate_addresses": 0,
        "chart_series_per_account": 1,
        "content_address_snapshots": 1,
        "decode_receipts": 1,
        "distinct_addresses": 1,
        "frequent_addresses": 1,
        "newest_per_account": 1,
        "paginate_activity": 1,
        "token_net_positions": 2,
        "transfer_ledger": 2,
    }.items(),
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, sample_folder, name, n_shuffles
):
    plan = get_explain_output(QUERIES[name](spark, sample_folder), "simple")
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_folder):
    plan = get_explain_output(QUERIES["token_net_positions"](spark, sample_folder))
    assert re.search(r"PushedFilters: .*EqualTo\(feed,tokentx\)", plan)
    assert not re.search("ReadSchema: .*(call_data|gas|time_stamp)", plan)


def test_json_is_parsed_once_when_referenced_by_filter(spark, sample_folder):
    assert (
        get_explain_output(QUERIES["display_rows"](spark, sample_folder)).count(
            "from_json("
        )
        == 1
    )


def test_stored_activity_partitions_are_pruned_by_chain_and_feed(
    spark, sample_folder, output
):
    stored_df = store_parquet(read_table(spark, sample_folder, "activity"), output)
    plan = get_explain_output(stored_df.where("chain_id = 1 AND feed = 'tokentx'"))
    assert re.search("PartitionFilters: .*chain_id.*tokentx", plan)


def test_type_casting_codegen_stays_below_jit_method_limit(spark, sample_folder):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_explain_output(
            read_typed_activity(spark, sample_folder), "codegen"
        )
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert int(max_method_size) < JIT_LIMIT_BYTES


def test_salted_watchlist_requests_are_not_broadcast(spark, sample_folder):
    plan = get_executed_plan(QUERIES["select_watched_activity"](spark, sample_folder))
    assert set(re.findall(r"(\w+Join).*\blane#", plan)) == {"SortMergeJoin"}
