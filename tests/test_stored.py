"""Tests for stored tables and the shared workspace."""

import json
import random
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerloom import workspace
from ledgerloom.sources import stored
from ledgerloom.sources.layout import JSON_LINES, PARQUET, Layout, sharded_layout
from ledgerloom.sources.stored import StoredTable, replace_table
from tests.helpers import measure_bytes_read, get_executed_plan, collect_sorted_rows

SCHEMA = "key BIGINT, text STRING"
SHARDED_LAYOUT = Layout("json", shard_by=["key"], sort_by=["key"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.mark.parametrize(
    "layout", [PARQUET, JSON_LINES, SHARDED_LAYOUT, sharded_layout("key")]
)
def test_upsert_replaces_all_rows_for_key(spark, frame, output, layout):
    table = StoredTable(spark, output, SCHEMA, ["key"], layout)
    assert table.read().isEmpty()
    table.upsert(frame((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.upsert(frame((1, "f"), (None, "g")), clearing=frame((1, ""), (2, "")))
    table.upsert(frame())
    expected = [(1, "f"), (3, "d"), (None, "g")]
    assert collect_sorted_rows(StoredTable.open(spark, output).read()) == expected
    assert (
        collect_sorted_rows(table.read_keys(frame((2, ""), (3, ""), (None, ""))))
        == expected[1:]
    )
    assert collect_sorted_rows(table.find("key", 1)) == expected[:1]
    table.compact()
    assert len(table.folders()) == 1
    assert collect_sorted_rows(table.read()) == expected


def test_append_is_idempotent_per_batch(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA)
    table.append(frame((1, "a")), "monday-1")
    table.compact()
    table.append(frame((1, "a")), "monday-1")
    table.append(frame((1, "a")), "tuesday")
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA, ["key"])
    table.upsert(frame((1, "old"), (2, "old")))
    with pytest.raises(Exception, match="stopped"):
        failing_df = frame((1, "")).withColumn(
            "text", F.raise_error("stopped").cast("string")
        )
        table.upsert(failing_df, "second", clearing=frame((2, "")))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "old")]
    table.upsert(frame((1, "new")), "second")
    assert collect_sorted_rows(table.read()) == [(1, "new"), (2, "old")]


def test_replace_removes_old_rows_and_backs_up_previous_run(
    spark, frame, output, monkeypatch
):
    def read_json_rows(path):
        return collect_sorted_rows(spark.read.json(path), "key", "text")

    replace_table(frame((1, "earlier run")), output, JSON_LINES)
    monkeypatch.setattr(stored, "_written_by_this_process", set())
    replace_table(frame((2, "this run")), output, JSON_LINES)
    assert collect_sorted_rows(
        replace_table(frame((3, "new")), output, JSON_LINES)
    ) == [(3, "new")]
    assert read_json_rows(output) == [(3, "new")]
    assert read_json_rows(f"{output}_replaced") == [(1, "earlier run")]


def test_tiered_compaction_preserves_upserts_and_deletes_and_limits_commits(
    spark, frame, output, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_PER_TIER", 2)
    table, rng, expected = (
        StoredTable(spark, output, SCHEMA, ["key"]),
        random.Random(2),
        {},
    )
    for batch_id in range(12):
        upserted_key, deleted_key = rng.sample(range(6), 2)
        table.upsert(
            frame((upserted_key, str(batch_id))),
            f"b{batch_id}",
            clearing=frame((deleted_key, "")),
        )
        expected = {k: v for k, v in expected.items() if k != deleted_key} | {
            upserted_key: str(batch_id)
        }
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len(table.folders()) <= 4 and len(list(Path(output).glob("commit=*"))) <= 6
    assert table.has_batch("b0") and not table.has_batch("b12")


def test_appended_commits_are_compacted(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA)
    for key in range(stored.COMMITS_PER_TIER + 1):
        table.append(frame((key, "")))
    assert len(table.folders()) == 2
    assert table.read().count() == stored.COMMITS_PER_TIER + 1


def test_single_key_lookup_prunes_other_shards(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA, ["key"], sharded_layout("key"))
    table.replace(frame(*((key, "old") for key in range(100))))
    table.upsert(frame((7, "new"), (8, "new")))
    matched_df = table.read_keys(frame((7, "")))
    assert re.search(
        r"PartitionFilters: \[shard#\d+ IN \(0of1,\dof8\)",
        get_executed_plan(matched_df),
    )
    assert collect_sorted_rows(matched_df) == [(7, "new")]


def test_key_lookup_bytes_read_do_not_scale_with_table_size(spark, output):
    def measure_lookup_bytes(n_rows):
        table = StoredTable(
            spark, f"{output}/{n_rows}", SCHEMA, ["key"], sharded_layout("key")
        )
        df = spark.range(n_rows).selectExpr(
            "id AS key", "sha2(string(id), 512) AS text"
        )
        table.upsert(df)
        table.upsert(df.limit(3))
        keys_df = spark.range(0, 100_000, 1000).selectExpr("int(id) AS key")
        matched_rows, n_bytes = measure_bytes_read(
            spark, lambda: collect_sorted_rows(table.read_keys(keys_df))
        )
        assert sorted(key for key, _ in matched_rows) == list(range(0, 100_000, 1000))
        missing_keys_df = keys_df.selectExpr("-1 - key AS key")
        matched_rows, n_bytes_on_miss = measure_bytes_read(
            spark, lambda: collect_sorted_rows(table.read_keys(missing_keys_df))
        )
        assert matched_rows == [] and n_bytes_on_miss < n_bytes / 5
        return n_bytes

    small_table_bytes = measure_lookup_bytes(150_000)
    large_table_bytes = measure_lookup_bytes(1_500_000)
    assert 100 * 128 < small_table_bytes and large_table_bytes < 1.6 * small_table_bytes


def test_range_lookup_within_key_skips_out_of_range_rows(spark, output):
    schema = f"{SCHEMA}, place BIGINT"
    layout = sharded_layout("key", sort_by=["place"])
    table = StoredTable(spark, output, schema, layout=layout)
    table.replace(
        spark.range(200_000).selectExpr("1 AS key", "md5(string(id)) text", "id place")
    )
    ranges_df = spark.createDataFrame(
        [(1, 7000, 7100), (1, 7050, 7200)], "key INT, a INT, b INT"
    )
    _, full_scan_bytes = measure_bytes_read(
        spark, lambda: table.read_keys(ranges_df).toArrow()
    )
    result, range_scan_bytes = measure_bytes_read(
        spark, lambda: table.read_keys(ranges_df, ("a", "b")).toArrow()
    )
    assert (
        sorted(result["place"].to_pylist()) == list(range(7000, 7201))
        and range_scan_bytes < full_scan_bytes / 20
    )


def test_json_lines_upsert_touches_only_affected_shard(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA, ["key"], SHARDED_LAYOUT)
    table.upsert(frame(*((key, "old") for key in range(100))))
    file_contents = {
        file: file.read_text() for file in Path(output).rglob("part-*.json")
    }
    other_shards = {
        file: text for file, text in file_contents.items() if '"key":7,' not in text
    }
    for file in other_shards:
        file.write_text("damaged on purpose")
    table.upsert(frame((7, "new")))
    for file, text in other_shards.items():
        file.write_text(text)
    expected = {key: "new" if key == 7 else "old" for key in range(100)}
    for df in (table.read(), spark.read.json(output)):
        assert sorted(collect_sorted_rows(df, "key", "text")) == list(expected.items())


@pytest.mark.parametrize("layout", [sharded_layout("key"), SHARDED_LAYOUT])
def test_schema_evolution_allows_new_columns(spark, frame, output, layout):
    StoredTable(spark, output, SCHEMA, ["key"], layout).upsert(
        frame((1, "a"), (2, "b"))
    )
    evolved_df = frame((2, "c")).withColumn("note", F.lit(5))
    StoredTable(spark, output, evolved_df.schema, ["key"], layout).upsert(evolved_df)
    assert collect_sorted_rows(StoredTable.open(spark, output).read()) == [
        (1, "a", None),
        (2, "c", 5),
    ]
    with pytest.raises(ValueError, match="other columns"):
        StoredTable(spark, output, SCHEMA, ["key"], layout).upsert(frame())


def test_shards_are_sorted_and_find_reads_only_matching_shard(spark, frame, output):
    table = StoredTable(spark, output, SCHEMA, layout=SHARDED_LAYOUT)
    table.replace(frame(*((key * 37 % 100, "") for key in range(100))))
    for file in Path(output).rglob("part-*"):
        keys = [json.loads(line)["key"] for line in file.read_text().splitlines()]
        assert keys == sorted(keys)
        if 7 not in keys:
            file.write_text("damaged on purpose")
    assert collect_sorted_rows(table.find("key", 7)) == [(7, "")]


def test_flattened_json_preserves_numeric_precision_and_types(frame, output):
    json_fields = (
        '"value":1.50e+18,"big":'
        + "9" * 1200
        + r',"a\"|":"é\n1|","b":[{"key":1.0}],"c":true'
    )
    input_df = frame((1, f'{{ {json_fields}, "key": 5, "d": null}}\r'), (2, None))
    result_df = replace_table(
        input_df, output, Layout("json", spread="text", aliases=[("Key", "key")])
    )
    expected_lines = [
        f'{{"key":1,"Key":1,{json_fields},"d":null}}',
        '{"key":2,"Key":2}',
    ]
    assert collect_sorted_rows(result_df) == list(enumerate(expected_lines, 1))
    (file,) = Path(output).rglob("part-*.json")
    assert file.read_text().splitlines() == expected_lines


def test_invalid_table_operations_raise(spark, frame, output):
    with pytest.raises(ValueError, match="batch name"):
        StoredTable(spark, output, SCHEMA).append(frame(), "../elsewhere")
    with pytest.raises(ValueError, match="takes upserts"):
        StoredTable(spark, output, SCHEMA, ["key"]).append(frame())
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, output)
    replace_table(spark.range(1), output)
    with pytest.raises(ValueError, match="other columns"):
        StoredTable(spark, output, SCHEMA).append(frame())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in workspace.spooled(spark.range(3)).inputFiles()
    )


def test_releasing_spools_deletes_only_files_created_in_scope(spark):
    retained_df = workspace.spooled(spark.range(3))
    with workspace.releasing_spools(spark):
        (file,) = workspace.spooled(spark.range(3).coalesce(1)).inputFiles()
    assert not Path.from_uri(file).exists() and retained_df.count() == 3


def test_cluster_requires_configured_shared_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_dir(cluster_session)
