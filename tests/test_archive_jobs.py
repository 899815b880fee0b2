"""Tests for archive scan planning, lookup and backfill jobs. All test data is synthetic."""

import json
import random
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.operators import replay, watchlist
from ledgerloom.operators.activity import normalize_records, typed
from ledgerloom.operators.receipts import TRANSFER_TOPIC
from ledgerloom.operators.request_planning import plan_requests
from ledgerloom.plans import archive, backfill, exports, indexed_archive, ingest, tokens
from ledgerloom.session import ROWS_PER_SLICE_SETTING, temporary_settings
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import read_tables
from tests.brute_force import runs as brute_force
from tests.brute_force.basics import Tables
from tests.helpers import (
    address,
    assert_same_rows,
    at,
    measure_bytes_read,
    lines,
    page,
    collect_sorted_rows,
    table,
    tx_hash,
    write_table,
)


@pytest.fixture(scope="module")
def busy_account(tmp_path_factory):
    """Write many runs over one feed with dense blocks, reorged records and invalid timestamps."""
    rng = random.Random(4)
    input_dir = tmp_path_factory.mktemp("busy")

    def make_activity_row(tx_no):
        block = rng.choice([tx_no // 3] * 12 + [tx_no // 400 * 100, 0, tx_no // 3 + 40])
        timestamp = rng.choice([1000 + block] * 20 + [0, 10**12 + block])
        fields = {
            "block_number": str(block),
            "time_stamp": str(timestamp),
            "tx_hash": tx_hash(tx_no),
        }
        return fields | {"fetched_at": at(tx_no + rng.choice([0, 0, 0, 700]))}

    def make_run():
        start = rng.choice([-5, 0, 100, rng.randrange(500)])
        block_range = {
            "start_block": start,
            "end_block": rng.choice([2**63 - 1, 300, start + 90]),
        }
        pagination = {
            "page_size": rng.choice([1, 4, 25, 2**31 - 1]),
            "max_pages": rng.choice([1, 7]),
        }
        order = rng.choice(["asc", "desc"])
        return (
            block_range
            | pagination
            | {"sort_order": order, "started_at": at(rng.randrange(2500))}
        )

    activity_rows = [make_activity_row(rng.randrange(1500)) for _ in range(2500)]
    write_table(input_dir / "activity.parquet", "activity", activity_rows)
    write_table(input_dir / "runs.parquet", "runs", [make_run() for _ in range(60)])
    return str(input_dir)


def test_request_plan_over_many_slices_matches_brute_force(spark, busy_account):
    runs_df, raw_df = read_tables(spark, busy_account, "runs", "activity")
    with temporary_settings(spark, {ROWS_PER_SLICE_SETTING: "23"}):
        planned_rows = collect_sorted_rows(
            plan_requests(runs_df, normalize_records(raw_df))
        )
    assert_same_rows(planned_rows, brute_force.plan_scan_requests(Tables(busy_account)))
    assert any(is_oversized for *_, is_oversized in planned_rows)


def test_pruned_replay_matches_full_scan(spark, busy_account):
    runs_df, raw_df = read_tables(spark, busy_account, "runs", "activity")
    replayed = replay.replay_runs(replay.with_validity(typed(raw_df)), runs_df, n=80)
    expected = brute_force.replay_runs_as_of(Tables(busy_account), size=80)
    assert_same_rows(collect_sorted_rows(replayed.counts), expected)


def test_scan_plan_preserves_pagination_options_and_can_be_ingested(
    spark, tmp_path, output, stored
):
    activity = [{"block_number": str(block)} for block in (3, 3, 5, 8, 8, 8)]
    run_rows = [
        {"account": "0x1"},
        {"start_block": 9, "end_block": 8},
        {"max_pages": 0},
        {},
    ]
    ingest.plan_scans(
        table(spark, "runs", run_rows), table(spark, "activity", activity), output
    )
    reasons = ["invalid_account", "backwards_range", "no_pages"]
    assert stored("unplanned_runs") == list(enumerate(reasons, 1))

    write_table(tmp_path / "in" / "activity.parquet", "activity", activity)
    request_args = (
        f"--address {address(1)} --end-block 9 --sort desc --page-size 2 --max-pages 1"
    )
    cli.main(
        [
            "plan-scans",
            *request_args.split(),
            "--tables",
            str(tmp_path / "in"),
            "--output",
            output,
        ]
    )
    planned_df = StoredTable.open(spark, f"{output}/planned_runs").read()
    assert collect_sorted_rows(planned_df, "start_block", "end_block") == [
        (0, 4),
        (5, 7),
        (8, 8),
        (9, 9),
    ]
    assert set(
        collect_sorted_rows(planned_df, "sort_order", "page_size", "max_pages")
    ) == {("desc", 2, 1)}
    assert stored("oversized_blocks", "block_number", "n_expected") == [(8, 3)]
    api_pages = [
        page(run.run_id, 1, [{"blockNumber": run.end_block}])
        for run in planned_df.collect()
    ]
    records_df = ingest.ingest(planned_df, table(spark, "api_pages", api_pages), output)
    assert collect_sorted_rows(records_df, "block_number") == [(4,), (7,), (8,), (9,)]


def test_selective_queries_scan_small_fraction_of_archive(
    spark, tmp_path, output, stored
):
    raw_df = spark.range(150_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS fetched_at",
        "1L AS chain_id",
        "'txlist' AS feed",
        "format_string('0x%040x', id % 3) AS account",
        "account AS from_address",
        "format_string('0x%040x', id % 1000) AS to_address",
        "format_string('0x%064x', id) AS tx_hash",
        "sha2(string(id), 512) AS call_data",
        *(
            f"string(id) AS {name}"
            for name in ("block_number", "time_stamp", "value_raw")
        ),
        *(f"string(NULL) AS {name}" for name in ("entry_no", "is_error")),
    )
    archive_dir = str(tmp_path / "archive")
    indexed_archive.index_archive(raw_df, archive_dir)

    def measure_fraction_read(index_name, action):
        total_bytes = sum(
            file.stat().st_size
            for file in Path(archive_dir, index_name).rglob("*.parquet")
        )
        result, bytes_read = measure_bytes_read(spark, action)
        return result, bytes_read / total_bytes

    lookup_keys = [(1, tx_hash(77).upper()), (1, tx_hash(90_000)), (2, tx_hash(77))]
    keys_df = spark.createDataFrame(lookup_keys, "chain_id INT, tx_hash STRING")
    matched_df, fraction_read = measure_fraction_read(
        "by_hash",
        lambda: indexed_archive.look_up_transactions(archive_dir, keys_df, output),
    )
    assert collect_sorted_rows(matched_df, "main_seq", "paid_wei") == [
        (77, "77"),
        (90_000, "90000"),
    ]
    assert stored("unknown_transactions") == [(tx_hash(77), 2)] and fraction_read < 0.05

    runs_df = table(spark, "runs", [{"start_block": 5000, "end_block": 5100}])
    selected_rows, fraction_read = measure_fraction_read(
        "by_address",
        lambda: collect_sorted_rows(
            indexed_archive.select_activity(archive_dir, runs_df)
        ),
    )
    assert (
        selected_rows
        == collect_sorted_rows(watchlist.select_requested(typed(raw_df), runs_df))
        and fraction_read < 0.05
    )
    counts_df, fraction_read = measure_fraction_read(
        "by_account", lambda: indexed_archive.replay_runs(archive_dir, runs_df, output)
    )
    assert (
        collect_sorted_rows(counts_df, "n_known", "n_served", "n_missed")
        == [(33, 10, 23)]
        and fraction_read < 0.05
    )


def test_replay_rerun_writes_no_duplicates_and_clears_stale_runs(
    spark, tmp_path, output, stored
):
    rows = [
        {"block_number": n, "time_stamp": n, "fetched_at": at(int(n))} for n in "12345"
    ]
    write_table(tmp_path / "in" / "activity.parquet", "activity", rows)
    archive_args = ["--archive", str(tmp_path / "archive")]
    cli.main(
        ["index", "--tables", str(tmp_path / "in"), *archive_args, "--by", "account"]
    )

    def replay_blocks(sort_order):
        request_args = f"--address {address(1)} --as-of {at(4).isoformat()} --page-size 1 --max-pages 2"
        options = [*request_args.split(), "--limit", "2", "--sort", sort_order]
        cli.main(["replay", *archive_args, *options, "--output", output])
        return collect_sorted_rows(
            spark.read.json(f"{output}/replayed"), "position", "blockNumber"
        )

    assert replay_blocks("asc") == [(1, 2), (2, 1)] and stored(
        "stale_runs", "n_missed"
    ) == [(2,)]
    assert replay_blocks("desc") == [(1, 4), (2, 3)] and stored("stale_runs") == []


def test_backfill_preserves_fields_added_in_later_batches(spark, output):
    store_path = f"{output}/store"
    raw_df = table(spark, "activity", [{"value_raw": '["7"]'}]).selectExpr(
        "*", "array(1) AS `a.b`"
    )
    json_fields = (
        '"timestamp":1.50e+18,"timeStamp":"é\\n","deep":{"a":[1.0,"|"]},"_source":true'
    )
    later_batch_df = table(
        spark, "export_files", [{"content": f'{{"deep":0,{json_fields}}}\n{{}}'}]
    )
    backfill.load_archive(raw_df, store_path)
    for _ in range(2):
        backfill.load_exports(later_batch_df, store_path)

    exported_lines = sorted(
        line for (line,) in backfill.export_store(spark, store_path, output).collect()
    )
    source_template = (
        '{"__source":{"origin":"export","origin_id":1,"record_no":%d,"run_id":1}'
    )
    assert exported_lines[1:] == [
        f"{source_template % 1},{json_fields}}}",
        f"{source_template % 2}}}",
    ]
    assert list(json.loads(exported_lines[0]).items())[1:] == [
        ("value", '["7"]'),
        ("a.b", [1]),
    ]


def test_backfill_stores_unmapped_fields_in_other_fields(spark):
    files_df = table(
        spark, "export_files", [{"content": lines({"hash": "h", "note": [1, "a"]})}]
    )
    (row,) = exports.backfill(table(spark, "activity", []), files_df).collect()
    assert (row.tx_hash, row.other_fields) == ("h", {"note": '[1,"a"]'})


def test_active_addresses_are_not_double_counted_after_append(spark, output):
    rows = [{"time_stamp": "1", "from_address": address(number)} for number in range(5)]
    archive.count_active_addresses(table(spark, "activity", rows[:3]), output)
    counts_df = archive.count_active_addresses(table(spark, "activity", rows), output)
    assert set(collect_sorted_rows(counts_df, "n_rows", "n_addresses")) == {(5, 5)}


def test_minted_tokens_are_decoded_from_latest_receipt(spark, output, stored):
    def abi_encode(content, length=None, offset=32):
        return f"0x{offset:064x}{len(content) if length is None else length:064x}{content.hex()}00"

    def make_receipt(
        tx_no, data, token_id=None, uri_token_id=None, status="0x1", seconds=0
    ):
        token_id = token_id or hex(tx_no)
        owner = tx_hash(0xAB)
        transfer_log = {
            "address": "0xC",
            "topics": [TRANSFER_TOPIC, tx_hash(0), owner, token_id],
        }
        uri_log = {
            "address": "0xc",
            "topics": ["any", owner.upper(), uri_token_id or token_id],
            "data": data,
        }
        body = json.dumps({"status": status, "logs": [transfer_log, uri_log]})
        return {"tx_hash": tx_hash(tx_no), "seen_at": at(seconds), "body": body}

    uri = abi_encode(" ipfs://é".encode())
    malformed = [
        abi_encode(b"\xff"),
        abi_encode(b"a", 3),
        abi_encode(b"a", 2**200),
        abi_encode(b"a", offset=64),
    ]
    receipts = [
        make_receipt(n, data)
        for n, data in enumerate([uri, abi_encode(b""), *malformed, f"{uri}0"])
    ]
    receipts += [
        make_receipt(7, uri, uri_token_id="0x9"),
        make_receipt(8, uri, token_id="0xzz"),
        make_receipt(9, uri),
    ]
    receipts += [
        make_receipt(9, uri, status="0x0", seconds=1),
        make_receipt(0, uri, token_id="0x5", seconds=-1),
    ]
    mint_log = [
        {"tx_hash": tx_hash(n), "contract": "0XC", "recipient": "r"}
        for n in range(1, 9)
    ]
    inputs = table(spark, "receipts", receipts), table(spark, "mint_log", mint_log)

    tokens_df = tokens.index_minted_tokens(*inputs, output)
    assert collect_sorted_rows(tokens_df, "token_id", "token_uri") == [
        *enumerate([" ipfs://é", ""] + [None] * 6)
    ]
    assert stored("missed_mints", "tx_hash", "owner") == [(tx_hash(0), address(0xAB))]
    expected_unreadable = [(hex(n), ["token_uri"]) for n in range(2, 8)] + [
        ("0xzz", ["token_id"])
    ]
    assert stored("unreadable_mints", "token_hex", "unreadable") == expected_unreadable
