"""Tests for streaming jobs across micro-batches and restarts. All rows are synthetic."""

import pytest

from ledgerloom import cli
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.streaming import activity, dashboard, exports, landing, pages, tokens
from ledgerloom.streaming.landing import AVAILABLE_NOW, StreamSettings
from tests.brute_force.basics import ZERO_ADDRESS, Tables
from tests.helpers import (
    at,
    lines,
    page,
    collect_sorted_rows,
    table,
    tx_hash,
    write_table,
)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, request, tables, output
):
    tables_dir = request.getfixturevalue(tables)
    batches = []
    stream = landing.read_table_as_stream(spark, tables_dir, "activity").select("seq")

    def collect_batch(batch_df, batch_id):
        batches.append([row.seq for row in batch_df.collect()])

    landing.start_foreach_batch(
        stream, collect_batch, output, AVAILABLE_NOW
    ).awaitTermination()
    assert len(batches) == landing.REPLAY_BATCHES
    assert sorted(sum(batches, [])) == sorted(
        row.seq for row in Tables(tables_dir).activity
    )


def test_late_row_is_ranked_into_top_n_snapshot(spark, land, output, run_with_a_stop):
    def start_top_two_summaries(stream):
        return activity.keep_summaries(stream, output, size=2)

    start_top_two_summaries(
        land("activity", {"time_stamp": "30"}, {"time_stamp": "10"})
    ).awaitTermination()
    run_with_a_stop(
        start_top_two_summaries,
        land("activity", {"seq": 3, "time_stamp": "20", "tx_hash": "A"}),
    )
    snapshots_df = activity.snapshots_table(spark, output).read()
    assert collect_sorted_rows(snapshots_df, "position", "seq") == [(1, 1), (2, 3)]
    summaries_df = activity.summaries_table(spark, output).read()
    assert collect_sorted_rows(
        summaries_df, "snapshot_size", "latest_seq", "hashes"
    ) == [(2, 1, ",a")]


def test_hourly_volume_includes_late_rows_and_ignores_duplicates(
    spark, land, output, run_with_a_stop
):
    def make_transfer(tx_id, timestamp):
        return {
            "tx_hash": tx_hash(tx_id),
            "time_stamp": str(timestamp),
            "value_raw": "1e18",
        }

    stream = land("activity", make_transfer(1, 3600), make_transfer(2, 9_000_000_000))
    activity.keep_hourly_volume(stream, output).awaitTermination()
    stream = land("activity", make_transfer(1, 3600), make_transfer(3, 7199))
    run_with_a_stop(activity.keep_hourly_volume, stream, output)
    volume_table = activity.volume_table(spark, output)
    assert collect_sorted_rows(volume_table.read(), "n_events", "volume_eth") == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert volume_table.read_batch("stream.1").count() == 1


def test_alert_is_emitted_immediately_and_exactly_once(
    spark, land, output, run_with_a_stop
):
    alerts_table = activity.alerts_table(spark, output)
    large_transfer = {"tx_hash": "0xab", "value_raw": "1e20"}
    run_with_a_stop(activity.raise_alerts, land("activity", large_transfer), output)
    assert collect_sorted_rows(alerts_table.read(), "tx_hash") == [("0xab",)]
    second_stream = land(
        "activity",
        large_transfer | {"tx_hash": "0xAB"},
        {"tx_hash": "0xc", "value_raw": "9" * 20},
    )
    activity.raise_alerts(second_stream, output).awaitTermination()
    assert collect_sorted_rows(alerts_table.read(), "tx_hash") == [("0xab",)]


def test_late_reply_completes_or_invalidates_scan(spark, land, output, run_with_a_stop):
    def ingest_and_read_values(reply):
        runs_df = table(spark, "runs", [{}])
        run_with_a_stop(pages.keep_records, land("api_pages", reply), runs_df, output)
        return collect_sorted_rows(
            pages.records_table(spark, output).read(), "position", "value_wei"
        )

    assert ingest_and_read_values(page(1, 2, [{"value": 30}])) == []
    first_page = page(1, 1, [{"value": 10}, {"value": 20}]) | {"attempt": 2}
    assert ingest_and_read_values(first_page) == [(1, "10"), (2, "20"), (3, "30")]
    assert ingest_and_read_values(page(1, 1, []) | {"http_status": 403}) == []


def test_redundant_replies_do_not_rewrite_records(spark, land, output):
    runs_df = table(spark, "runs", [{}])
    only_page = page(1, 1, [{"value": 10}])
    pages.keep_records(land("api_pages", only_page), runs_df, output).awaitTermination()
    redundant_stream = land(
        "api_pages", only_page | {"attempt": 5}, page(1, 2, [{"value": 20}])
    )
    pages.keep_records(redundant_stream, runs_df, output).awaitTermination()
    records_table = pages.records_table(spark, output)
    assert collect_sorted_rows(records_table.read(), "value_wei") == [("10",)]
    reader = spark.read.schema(records_table.schema).option("recursiveFileLookup", True)
    assert reader.parquet(*records_table.folders()).where("position = 1").count() == 1


def test_export_counts_accumulate_across_batches(spark, land, output, run_with_a_stop):
    first_stream = land("export_files", {"content": lines({"timeStamp": 9}) + "{cut"})
    exports.load_exports(first_stream, output).awaitTermination()
    second_stream = land(
        "export_files", {"file_id": 2, "file_name": "late.jsonl", "content": "{}"}
    )
    run_with_a_stop(exports.load_exports, second_stream, output)
    assert collect_sorted_rows(exports.counts_table(spark, output).read()) == [
        (1, 2, 2, 1, 9, at(0))
    ]
    assert exports.records_table(spark, output).read().count() == 2
    quarantine_df = exports.quarantine_table(spark, output).read()
    assert collect_sorted_rows(quarantine_df, "file_id", "line_no", "line") == [
        (1, 2, "{cut")
    ]


def test_balances_ignore_duplicate_mints(spark, land, output, run_with_a_stop):
    def make_mint(mint_seq, recipient):
        return {"mint_seq": mint_seq, "contract": "C", "recipient": recipient}

    tokens.keep_balances(
        land("mint_log", make_mint(5, "A"), make_mint(6, "B")), output
    ).awaitTermination()
    second_stream = land(
        "mint_log", make_mint(5, "A"), make_mint(2, "a"), make_mint(9, ZERO_ADDRESS)
    )
    run_with_a_stop(tokens.keep_balances, second_stream, output)
    balances_df = tokens.read_balances_with_supply(spark, output)
    expected = [("a", 2, 5, 4), ("b", 1, 6, 4)]
    assert (
        collect_sorted_rows(balances_df, "owner", "balance", "last_mint_seq", "supply")
        == expected
    )


def test_state_store_uses_rocksdb_with_configured_partitions(spark, land, output):
    query = activity.raise_alerts(
        land("activity", {}), output, StreamSettings(state_partitions=2)
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numShufflePartitions, get_shuffle_partitions(spark)) == (
        2,
        8,
    )
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_dashboard_handles_out_of_order_files_replies_and_pins(
    spark, land, output, tmp_path
):
    write_table(tmp_path / "runs.parquet", "runs", [{}, {}])
    path_args = [
        "--landing",
        str(tmp_path),
        "--tables",
        str(tmp_path),
        "--output",
        output,
    ]

    def ingest_and_read_first_run(files, replies, pins):
        for name, rows in zip(
            dashboard.STREAMED_TABLES, (files, replies, pins), strict=True
        ):
            land(name, *rows)
        cli.main(["follow", "dashboard", *path_args, "--once"])
        first_run, second_run = collect_sorted_rows(
            dashboard.dashboard_table(spark, output).read()
        )
        assert second_run == (2, *[None] * 6, False, None)
        return first_run[1:]

    def make_reply(attempt, status):
        common_fields = {
            "artifact_kind": "data",
            "provider": "pinner",
            "body": '{"IpfsHash": "name"}',
        }
        return {"run_id": 1, "attempt": attempt, "http_status": status, **common_fields}

    export_file = {"file_name": "a.jsonl", "content": lines({"blockNumber": 7}) + "\n"}
    summary = (2, 1, 0, "7", "a.jsonl")
    assert ingest_and_read_first_run([export_file], [make_reply(2, 200)], []) == (
        *summary,
        "name",
        False,
        None,
    )
    pin = {"cid": "name", "content": b"hi"}
    assert ingest_and_read_first_run([], [], [pin]) == (*summary, "name", True, "hi")
    updated_row = ingest_and_read_first_run(
        [{"file_id": 2, "content": "cut"}], [make_reply(1, 401)], []
    )
    assert updated_row == (1, *[None] * 5, False, None)
