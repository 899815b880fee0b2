"""Tests for batch job outputs, reports, input validation and rerun behavior.

All records, malformed lines and console logs are synthetic.
"""

import json
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.plans import archive, chart, exports, ingest, publish, tokens
from ledgerloom.plans.all_stages import STAGES, AllStages
from ledgerloom.plans.convert import convert
from ledgerloom.plans.first_stages import ingest_and_chart
from ledgerloom.session import temporary_settings
from ledgerloom.sources.content_store import ContentStore
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.remote import Reply
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import read_table
from tests.brute_force.basics import Tables, cid_of
from tests.helpers import (
    address,
    at,
    lines,
    page,
    collect_sorted_rows,
    table,
    tx_hash,
    write_table,
)


@pytest.fixture
def export_tree(tmp_path):
    files = {
        "run_id=1/part-0.jsonl": lines(
            {"timeStamp": 5, "note": {"kept": [1]}}, {"timeStamp": 9}
        ),
        "run_id=1/more.json": '[\n{"timeStamp": "7", "value": 1.50e+18}\n]',
        "run_id=2/part-0.jsonl": lines({"value": "1"}) + "{cut\n",
        "run_id=3/notes.txt": "nothing here",
    }
    for name, content in files.items():
        (tmp_path / "my exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my exports" / name).write_text(content)
    return str(tmp_path / "my exports")


def test_ingest_reports_scans_and_preserves_all_fields(spark, output, stored):
    runs_df = table(spark, "runs", [{}, {"account": "0x123"}, {}, {"max_pages": 1}])
    record = {"value": "5", "functionName": "swap()"}
    pages_df = table(spark, "api_pages", [page(1, 1, [record]), page(4, 1, [{}, {}])])
    requested_runs = []

    def fetch_pages(valid_runs_df):
        requested_runs.extend(collect_sorted_rows(valid_runs_df, "run_id"))
        return pages_df

    ingest.ingest(runs_df, fetch_pages, output)
    assert requested_runs == [(1,), (3,), (4,)]
    assert stored("scans", "run_id", "outcome", "is_complete") == [
        (1, "short_page", True),
        (2, "invalid_account", False),
        (3, "failed", False),
        (4, "max_pages", False),
    ]
    (row,) = ingest.open_records_table(spark, output).find("run_id", 1).collect()
    assert (
        json.loads(row.record).items()
        >= (record | {"run_id": 1, "timeStamp": 0}).items()
    )


def test_reingest_overwrites_only_requested_runs(spark, output, stored):
    initial_pages = [page(run_id, 1, [{"value": "1"}]) for run_id in (1, 2, 3)]
    ingest.ingest(
        table(spark, "runs", [{}, {}, {}]),
        table(spark, "api_pages", initial_pages),
        output,
    )
    updated_pages = [page(1, 1, [{"value": "2"}])]
    ingest.ingest(
        table(spark, "runs", [{}, {}]), table(spark, "api_pages", updated_pages), output
    )
    assert stored("records", "run_id", "value_wei") == [(1, "2"), (3, "1")]
    assert collect_sorted_rows(
        spark.read.json(f"{output}/records"), "run_id", "value"
    ) == [(1, "2"), (3, "1")]


def test_convert_reads_folders_and_writes_newest_first(
    spark, export_tree, output, stored
):
    convert(export_tree, output, limit=1)
    convert(export_tree, output)
    (folder,) = StoredTable.open(spark, f"{output}/snapshots").folders()
    (file,) = Path(folder).rglob("part-*")
    records = [json.loads(line) for line in file.read_text().splitlines()]
    added_columns = StoredTable.open(spark, f"{output}/snapshots").schema.names
    assert [
        {key: record[key] for key in record if key not in added_columns}
        for record in records
    ] == [
        {"timeStamp": 9},
        {"timeStamp": "7", "value": 1.5e18},
        {"timeStamp": 5, "note": {"kept": [1]}},
    ]
    assert "1.50e+18" in file.read_text()
    assert stored("folder_problems") == [
        (2, "unreadable_file", "part-0.jsonl"),
        (3, "no_usable_file", None),
    ]


def test_folder_and_table_sources_give_same_results(
    spark, odd_folder, tmp_path, output
):
    files = [vars(file) for file in Tables(odd_folder).export_files]
    edge_case_files = [
        (9001, "a.jsonl", ""),
        (9001, "part-0", lines({"value": 1})),
        (9002, "_SUCCESS", ""),
        (9003, "_old é.json", '[{"value": 2}]'),
        (9004, ".hidden.jsonl", lines({"value": 3})),
        (
            9005,
            "part-0",
            lines(*({"timeStamp": n % 7} for n in range(2500))).replace("3}", "3}\n"),
        ),
        (9006, "part-0", "\ufeff" + lines({"value": 4}, {"value": 5})),
        (9007, "part-0", "\ufeff"),
    ]
    for i, (run_id, name, content) in enumerate(edge_case_files):
        file_metadata = {"file_id": -9000 - i, "run_id": run_id, "file_name": name}
        files.append(file_metadata | {"content": content})
    for file in files:
        path = tmp_path / "tree" / f"run_id={file['run_id']}" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"], newline="")

    def collect_results(source):
        dfs = [exports.inspect_folders(source), convert(source, output)]
        dfs.append(chart.chart(source, output))
        for report in ("folder_problems", "rejected_runs"):
            dfs.append(StoredTable.open(spark, f"{output}/{report}").read())
        return [collect_sorted_rows(df.drop("file_id", "first_bad_line")) for df in dfs]

    assert collect_results(str(tmp_path / "tree")) == collect_results(
        table(spark, "export_files", files)
    )


def test_repeated_export_leaves_no_duplicates_for_external_readers(spark, output):
    for _ in range(2):
        archive.export_json_lines(table(spark, "activity", [{}, {}]), output)
    assert collect_sorted_rows(spark.read.json(f"{output}/activity_jsonl"), "seq") == [
        (1,),
        (2,),
    ]


def test_ingest_and_chart_is_idempotent_and_reports_runs_without_bars(
    spark, output, stored
):
    runs_df = table(spark, "runs", [{}, {}, {}, {"account": None}])
    pages = [page(1, 1, [{"value": "2e18"}]), page(2, 1, [{"value": "x"}])]
    for _ in range(2):
        bars_df = ingest_and_chart(runs_df, table(spark, "api_pages", pages), output)
    assert collect_sorted_rows(bars_df, "value_label", "n_ingested", "n_snapshot") == [
        ("2.0000", 1, 1)
    ]
    snapshots_df = spark.read.json(f"{output}/snapshots")
    assert collect_sorted_rows(snapshots_df, "run_id", "value") == [
        (1, "2e18"),
        (2, "x"),
    ]
    assert stored("runs_without_bars") == [
        (2, "bad_value"),
        (3, "failed"),
        (4, "invalid_account"),
    ]


def test_catch_up_plan_is_valid_runs_table_and_covers_last_block(spark, output, stored):
    full_range_run = {"start_block": -(2**63), "end_block": 2**63 - 1, "max_pages": 1}
    later_run = {"start_block": 50, "end_block": 59, "started_at": at(1)}
    runs_df = table(spark, "runs", [full_range_run, later_run])
    pages = [page(1, 1, [{"blockNumber": 7}, {"blockNumber": 9}]), page(2, 1, [])]
    ingest.plan_catch_up(runs_df, table(spark, "api_pages", pages), output)
    assert stored("catch_up_runs", "start_block", "end_block") == [
        (60, 2**63 - 1),
        (9, 49),
    ]
    planned_runs_df = StoredTable.open(spark, f"{output}/catch_up_runs").read()
    ingest.ingest(planned_runs_df, table(spark, "api_pages", []), output)
    assert stored("scans", "outcome") == [("failed",)] * 2


def test_audit_reports_faults_by_line_number(spark, output, stored):
    content = lines(
        {"hash": "A"}, {"hash": "a", "from": "x", "to": "y"}, {"blockNumber": 10**9}
    )
    files_df = table(spark, "export_files", [{"content": content}])
    exports.audit(files_df, table(spark, "runs", [{}]), output)
    faulty_records = stored("faulty_records", "line_no", "faults")
    assert faulty_records == [(2, ["foreign", "repeated"]), (3, ["out_of_range"])]


def test_inspect_folders_accepts_single_file(spark, export_tree):
    json_report_df = exports.inspect_folders(f"{export_tree}/run_id=1/more.json")
    assert collect_sorted_rows(
        json_report_df, "run_id", "file_format", "n_records"
    ) == [(1, "document", 1)]
    text_report_df = exports.inspect_folders(f"{export_tree}/run_id=3/notes.txt")
    assert collect_sorted_rows(text_report_df, "file_format") == [("unreadable",)]


def test_preserves_line_numbers_when_file_is_split_across_tasks(
    spark, tmp_path, output
):
    numbered_lines = (lines({"nonce": n}) if n % 7 else " \r\n" for n in range(1, 2000))
    (tmp_path / "a b+c.jsonl").write_text("".join(numbered_lines), newline="")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines_df = exports.load_lines(str(tmp_path / "a b+c.jsonl"), output, ["nonce"])
    assert dict(collect_sorted_rows(lines_df, "line_no", "nonce")) == {
        n: str(n) for n in range(1, 2000) if n % 7
    }
    assert set(collect_sorted_rows(lines_df, "file_name")) == {("a b+c.jsonl",)}


def test_rejects_output_path_that_overwrites_input(spark, export_tree, tmp_path):
    with pytest.raises(ValueError, match="holds input"):
        convert(export_tree, export_tree + "/")
    write_table(tmp_path / "activity.parquet", "activity", [{}])
    with pytest.raises(ValueError, match="holds input"):
        raw_df = read_table(spark, str(tmp_path), "activity")
        archive.export_json_lines(raw_df, str(tmp_path / "activity.parquet"))


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(
    spark, export_tree, output, stored
):
    assert exports.load_lines(export_tree, output).count() == 4
    assert stored("rejected_lines", "run_id", "line_no", "line") == [(2, 2, "{cut")]
    with pytest.raises(Exception, match="Line 2 of part-0.jsonl in run 2"):
        exports.load_lines(export_tree, output, strict=True)


def test_chart_reports_reasons_for_rejected_runs(spark, output, stored):
    contents = [
        lines({"value": "1"}) + "[]",
        lines({"value": "1"}, {"value": ""}),
        "{}",
        "\n",
    ]
    files = [
        {"run_id": run_id, "content": text} for run_id, text in enumerate(contents)
    ]
    assert collect_sorted_rows(
        chart.chart(table(spark, "export_files", files), output), "run_id"
    ) == [(0,)]
    assert stored("skipped_lines", "run_id", "line_no") == [(0, 2)]
    rejected_runs = stored("rejected_runs", "run_id", "verdict")
    assert rejected_runs == [(1, "bad_value"), (2, "no_values"), (3, "no_records")]


def test_repeated_publish_deduplicates_content(spark, output, stored):
    files = [
        {"run_id": 1, "file_name": "part-1", "content": "b"},
        {"run_id": 1, "file_name": "part-0", "content": "a\n"},
        {"run_id": 2, "content": "a\nb\n"},
        {"run_id": 3, "file_name": "notes.txt", "content": ""},
    ]
    inputs = (
        table(spark, "export_files", files),
        table(
            spark,
            "chart_images",
            [{"content": b"picture"}] * 2 + [{"content": b"unused"}],
        ),
        table(spark, "runs", []),
        table(spark, "chains", []),
    )
    publish.publish(*inputs, output)
    first, second = publish.publish(*inputs, output).collect()
    store = ContentStore(spark, f"{output}/content")
    assert first[1:] == second[1:]
    assert b"".join(store.get(first.data_cid)) == b"a\nb\n"
    assert b"".join(store.get(first.image_cid)) == b"picture"
    assert cid_of(b"".join(store.get(first.metadata_cid))) == first.metadata_cid
    assert store.table.read().count() == 4
    assert stored("manifest", "run_id") == [(1,), (2,)]
    assert stored("runs_without_data") == [(3,)]


def test_publish_chunks_files_and_preserves_bytes(spark, tmp_path, output):
    bom = "\ufeff".encode()
    long_file = b"".join(b'{"nonce": %d}\r\n' % n for n in range(2500))
    contents = [
        long_file,
        bom + long_file + b"cut",
        bom,
        bom + b"\n",
        b"\xff\n\n",
        b"\n",
        b"",
    ]
    for run_id, content in enumerate(contents):
        (tmp_path / "tree" / f"run_id={run_id}").mkdir(parents=True)
        (tmp_path / "tree" / f"run_id={run_id}" / "part-0").write_bytes(content)
    empty_dfs = (table(spark, name, []) for name in ("chart_images", "runs", "chains"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        manifest_df = publish.publish(str(tmp_path / "tree"), *empty_dfs, output)
    newline_terminated = [
        content and content.removesuffix(b"\n") + b"\n" for content in contents
    ]
    assert collect_sorted_rows(manifest_df, "run_id", "data_cid") == list(
        enumerate(map(cid_of, newline_terminated))
    )
    chunks = list(
        ContentStore(spark, f"{output}/content").get(cid_of(newline_terminated[1]))
    )
    assert len(chunks) == 3 and b"".join(chunks) == newline_terminated[1]


def test_pipeline_resumes_after_interruption_at_each_table(
    spark, output, stored, monkeypatch
):
    runs_df = table(
        spark, "runs", [{"contract": address(2), "recipient": address(3)}, {}, {}]
    )
    pages_df = table(
        spark, "api_pages", [page(run_id, 1, [{"value": "1"}]) for run_id in (1, 2)]
    )
    baseline_job = AllStages(runs_df, pages_df, f"{output}-unbroken", "first")
    expected = collect_sorted_rows(baseline_job.run())

    original_commit = StoredTable._commit
    interrupted_paths = set()

    def interrupt_after_first_commit(self, *args):
        original_commit(self, *args)
        if self.path not in interrupted_paths:
            interrupted_paths.add(self.path)
            raise InterruptedError

    monkeypatch.setattr(StoredTable, "_commit", interrupt_after_first_commit)
    result_df = None
    while result_df is None:
        try:
            result_df = AllStages(runs_df, pages_df, output, "first").run()
        except InterruptedError:
            continue
    assert len(interrupted_paths) > len(STAGES)
    assert collect_sorted_rows(result_df) == expected
    assert stored("content") == collect_sorted_rows(baseline_job.store.table.read())
    assert stored("mint_requests", "run_id") == [(1,)]


def test_stage_fails_without_upstream_output(spark, output):
    job = AllStages(
        table(spark, "runs", []), table(spark, "api_pages", []), output, "first"
    )
    with pytest.raises(FileNotFoundError):
        job.run_stage("publish")


def test_late_receipt_resolves_pending_deployments_and_mints(spark, output, stored):
    runs_df = table(spark, "runs", [{"recipient": address(3), "token_uri": "ipfs://a"}])
    submissions = [
        {"send_kind": kind, "send_log": tx_hash(1)} for kind in ("deploy", "mint")
    ]
    submissions_df = table(spark, "submissions", submissions)
    uploads_df = table(spark, "upload_replies", [])
    get_code_reply = {
        "rpc_method": "eth_getCode",
        "address": address(2),
        "body": '{"result":"0x60"}',
    }
    replies_df = table(spark, "rpc_replies", [get_code_reply])
    body = json.dumps({"contractAddress": address(2), "logs": []})

    def run_jobs(receipts):
        receipts_df = table(spark, "receipts", receipts)
        tokens.record_deployments(
            runs_df, submissions_df, receipts_df, replies_df, output
        )
        tokens.prepare_mints(
            runs_df, uploads_df, submissions_df, receipts_df, replies_df, output
        )
        tokens.record_mints(submissions_df, receipts_df, output)

    run_jobs([])
    assert stored("failed_deployments", "outcome") == [("pending",)]
    assert stored("open_mints", "outcome") == [("pending",)]
    assert stored("blocked_mints", "errors") == [("missing_contract",)]
    run_jobs([{"tx_hash": tx_hash(1), "seen_at": at(60), "body": body}])
    assert (
        stored("failed_deployments")
        == stored("blocked_mints")
        == stored("open_mints")
        == []
    )
    assert (
        stored("contracts", "contract")
        == stored("mint_requests", "contract")
        == [(address(2),)]
    )
    assert stored("minted_tokens", "submission_id", "tx_hash") == [(2, tx_hash(1))]


def test_merge_is_order_independent_and_idempotent(spark, output):
    def make_batch(seq, block_number):
        row = {
            "seq": seq,
            "fetched_at": at(seq),
            "tx_hash": tx_hash(1),
            "block_number": block_number,
        }
        return table(spark, "activity", [row, {"seq": -seq}])

    for batch_df in (make_batch(2, "20"), make_batch(1, "10"), make_batch(2, "20")):
        archive.merge_batch(batch_df, output)
    current_df = archive.read_current_records(spark, output)
    assert collect_sorted_rows(
        current_df, "seq", "block_number", "n_versions", "first_fetched_at"
    ) == [
        (-1, 0, 1, at(0)),
        (-2, 0, 1, at(0)),
        (2, 20, 2, at(1)),
    ]


def test_overlapping_batches_do_not_double_count_rows(spark, output):
    fetches = [
        {"fetched_at": at(600 * n), "tx_hash": tx_hash(n % 4)} for n in range(20)
    ]
    raw_df = table(spark, "activity", fetches)
    archive.merge_archive(raw_df.where("seq <= 15"), output, n_batches=2)
    archive.merge_batch(raw_df.where("seq BETWEEN 12 AND 17"), output)
    assert (
        collect_sorted_rows(archive.merge_archive(raw_df, output), "n_versions")
        == [(5,)] * 4
    )


def test_interrupted_merge_stays_readable_and_resumes(spark, output, monkeypatch):
    fetches = [{"fetched_at": at(600 * n), "tx_hash": tx_hash(1)} for n in range(9)]
    raw_df = table(spark, "activity", fetches)
    original_write = Layout.write

    def write_first_commit_only(self, df, path, n_shards):
        if "commit=000000000" not in path:
            raise InterruptedError
        original_write(self, df, path, n_shards)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Layout, "write", write_first_commit_only)
        archive.merge_archive(raw_df, output)
    assert collect_sorted_rows(
        archive.read_current_records(spark, output), "seq", "n_versions"
    ) == [(3, 3)]
    resumed_df = archive.merge_archive(raw_df.repartition(4), output)
    assert collect_sorted_rows(resumed_df, "seq", "n_versions") == [(9, 9)]


def test_global_snapshot_is_written_newest_first_with_explicit_nulls(spark, output):
    raw_df = table(
        spark, "activity", [{"time_stamp": str(n * 7 % 20)} for n in range(20)]
    )
    archive.chart_latest_records(raw_df.repartition(5), output, n=3)
    (file,) = Path(output).rglob("part-*.json")
    records = [json.loads(line) for line in file.read_text().splitlines()]
    assert [record["epoch_s"] for record in records] == [19, 18, 17]
    assert (records[0]["ts"], records[0]["tx_hash"]) == (
        "1970-01-01T00:00:19.000000Z",
        None,
    )


def test_check_amounts_quarantines_or_raises_in_strict_mode(spark, output, stored):
    raw_df = table(
        spark, "activity", [{"value_raw": value} for value in ("1e3", "1d", None)]
    )
    archive.check_amounts(raw_df, output)
    assert stored("bad_amounts", "seq") == [(2,)]
    archive.check_amounts(raw_df.where("seq <> 2"), output, strict=True)
    failure_cases = {
        "'1d'": raw_df,
        "no value_raw": raw_df.drop("value_raw"),
        "no records": raw_df.limit(0),
    }
    for message, invalid_df in failure_cases.items():
        with pytest.raises(ValueError, match=message):
            archive.check_amounts(invalid_df, output, strict=True)


def test_active_address_counts_include_late_rows_and_ignore_replayed_batch(
    spark, output
):
    for seq, day in [(1, 1), (2, 2), (3, 1), (3, 1)]:
        addresses = {"from_address": "a", "to_address": str(seq)}
        row = {"seq": seq, "time_stamp": str(day * 86_400), **addresses}
        estimates_df = archive.count_active_addresses(
            table(spark, "activity", [row]), output
        )
    actual = collect_sorted_rows(
        estimates_df.where("grain <> 'month'"), "period", "n_rows", "n_addresses"
    )
    assert actual == [("1970-01-02", 2, 3), ("1970-01-03", 1, 2), ("all", 3, 4)]


def test_cli_ingests_single_address_from_arguments(spark, output, stored, monkeypatch):
    def fake_api(run, page_no):
        record = {"hash": run["feed"], "value": run["start_block"]}
        return Reply(200, json.dumps({"result": [record]}))

    monkeypatch.setattr(cli, "HttpActivityApi", lambda url: fake_api)
    request_args = ["--address", address(5), "--feed", "tokentx", "--start-block", "12"]
    cli.main(
        [
            "ingest",
            *request_args,
            "--api-url",
            "https://api.example",
            "--output",
            output,
        ]
    )
    assert stored("records", "tx_hash", "value_wei") == [("tokentx", "12")]


def test_cli_runs_end_to_end_from_ingest_to_publish(
    spark, tmp_path, output, stored, capsys
):
    records = [
        {"timeStamp": timestamp, "value": f"{timestamp}e18"} for timestamp in (1, 3, 2)
    ]
    write_table(tmp_path / "tables/runs.parquet", "runs", [{"page_size": 9}])
    write_table(
        tmp_path / "tables/api_pages.parquet", "api_pages", [page(1, 1, records)]
    )
    write_table(tmp_path / "tables/chains.parquet", "chains", [])
    common_args = ["--tables", str(tmp_path / "tables"), "--output", output]
    snapshot_args = ["--records", f"{output}/snapshots"]
    cli.main(["ingest", *common_args])
    cli.main(
        ["convert", *common_args, "--records", f"{output}/records", "--limit", "2"]
    )
    cli.main(["chart", *common_args, *snapshot_args])
    cli.main(
        ["publish", *common_args, *snapshot_args, "--images", f"{output}/chart_images"]
    )
    cli.main(["query", "scan_outcomes", *common_args])
    assert stored("chart_series", "label", "value_label") == [
        ("#1", "3.0000"),
        ("#2", "2.0000"),
    ]
    assert stored("manifest", "n_lines", "primary_kind") == [(2, "metadata")]
    capsys.readouterr()
    cli.main(["show", f"{output}/scan_outcomes", "--run-id", "1"])
    assert "short_page" in capsys.readouterr().out
