"""Tests for prefilters that exclude unaffected rows from shuffles. All rows are synthetic."""

import pytest

from ledgerloom.operators import replay, sieves
from ledgerloom.operators.activity import typed
from ledgerloom.plans import archive
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.workspace import spooled
from tests.helpers import at, measure_shuffle_bytes, collect_sorted_rows, table, tx_hash

N_ROWS, ROW_BYTES = 5000, 2048


@pytest.fixture
def wide_table(spark, output):
    """Create a 10 MB table, then upsert key 1 and the null key and delete key 2."""
    text_expr = (
        "array_join(transform(sequence(1, 16), n -> sha2(concat(id, ':', n), 512)), '')"
    )
    initial_df = spark.range(N_ROWS).selectExpr(
        "nullif(id, 0) AS id", f"{text_expr} AS text"
    )
    stored_table = StoredTable(spark, output, initial_df.schema, ["id"])
    stored_table.upsert(initial_df)
    updates_df = spark.createDataFrame(
        [(None, "new"), (1, "new"), (1, "new")], initial_df.schema
    )
    stored_table.upsert(updates_df, clearing=spark.range(2, 3))
    return stored_table


def test_read_shuffles_only_updated_keys(wide_table, monkeypatch):
    assert measure_shuffle_bytes(wide_table.read()) < 20 * ROW_BYTES
    current_rows = collect_sorted_rows(wide_table.read())
    assert [row for row in current_rows if row[0] in (None, 1, 2)] == [
        (1, "new")
    ] * 2 + [(None, "new")]
    assert len(current_rows) == N_ROWS
    monkeypatch.setattr(sieves, "_SLOTS", 8)
    assert collect_sorted_rows(wide_table.read()) == current_rows


def test_lookup_with_many_missing_keys_shuffles_few_rows(spark, wide_table):
    matched_df = wide_table.read_keys(spark.range(-N_ROWS, 4))
    assert measure_shuffle_bytes(matched_df) < 20 * ROW_BYTES
    assert collect_sorted_rows(matched_df, "id") == [(1,), (1,), (3,)]


def test_merging_new_rows_does_not_materialize_batch(spark, output, monkeypatch):
    spooled_counts = []
    monkeypatch.setattr(
        archive, "spooled", lambda df: spooled_counts.append(df.count()) or spooled(df)
    )
    fetches = [{"fetched_at": at(n), "tx_hash": tx_hash(n % 2)} for n in range(100)]
    raw_df = table(spark, "activity", fetches)
    archive.merge_batch(raw_df.where("seq <= 98"), output)
    assert sum(spooled_counts) < 10
    archive.merge_batch(raw_df.union(raw_df).where("seq > 98"), output)
    assert (
        collect_sorted_rows(archive.read_current_records(spark, output), "n_versions")
        == [(50,)] * 2
    )


def test_with_validity_shuffles_only_refetched_records(spark):
    fetches = [{"fetched_at": at(n), "tx_hash": tx_hash(n % 199)} for n in range(200)]
    raw_df = table(
        spark, "activity", [row | {"call_data": "0" * ROW_BYTES} for row in fetches]
    )
    versioned_df = replay.with_validity(typed(raw_df))
    assert (
        measure_shuffle_bytes(versioned_df) < 20 * ROW_BYTES
        and versioned_df.count() == 200
    )
    assert collect_sorted_rows(
        versioned_df.dropna(subset="superseded_at"), "seq", "superseded_at"
    ) == [(1, at(199))]


def test_read_near_with_many_keys_avoids_shuffle(spark, wide_table, tmp_path):
    unkeyed_table = StoredTable(
        spark, str(tmp_path / "all"), wide_table.schema, layout=sharded_layout("id")
    )
    unkeyed_table.replace(wide_table.read())
    candidates_df = unkeyed_table.read_near(spark.range(3, 3000))
    assert measure_shuffle_bytes(candidates_df) == 0
    assert (
        candidates_df.where("id BETWEEN 3 AND 2999").count() == 2997
        and candidates_df.count() < 3010
    )
