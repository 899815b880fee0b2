"""Tests for the streaming token registry and its change feed. All mints are synthetic."""

from collections import Counter

from ledgerloom.operators.registry import tokens
from ledgerloom.streaming import registry
from ledgerloom.streaming.landing import StreamSettings
from tests.helpers import at, collect_sorted_rows

STREAM_SETTINGS = StreamSettings(state_partitions=2)
TOKEN_COLUMNS = ("contract", "mint_seq", "token_id")


def mint(mint_seq, day, contract="A"):
    logged_at = at((day - 1) * 86_400)
    return {
        "mint_seq": mint_seq,
        "contract": contract,
        "recipient": "R",
        "logged_at": logged_at,
    }


def feed(spark, output):
    changes_df = registry.changes_table(spark, output).read()
    return sorted(
        collect_sorted_rows(
            changes_df.selectExpr("day(change_date)", "change_kind", *TOKEN_COLUMNS)
        )
    )


def apply_change_feed(changes):
    token_counts = Counter()
    for _, change_kind, *token in changes:
        token_counts[tuple(token)] += 1 if change_kind == "add" else -1
    assert min(token_counts.values()) >= 0
    return sorted(token_counts.elements())


def test_late_mint_renumbers_only_later_tokens_in_same_contract(
    spark, land, output, tmp_path, run_with_a_stop
):
    def run_batch(stop_after, *mints):
        args = (land("mint_log", *mints), output, STREAM_SETTINGS)
        run_with_a_stop(registry.keep_registry, *args, after=stop_after)

    table = registry.registry_table(spark, output)
    run_batch(1, mint(10, 1), mint(30, 1), mint(40, 1, "B"))
    assert feed(spark, output) == []

    run_batch(2, mint(50, 1), mint(20, 2, "a"), mint(10, 1))
    assert collect_sorted_rows(table.read_batch("stream.1"), *TOKEN_COLUMNS) == [
        ("a", 20, 1),
        ("a", 30, 2),
        ("a", 50, 3),
    ]
    first_day_tokens = [("a", 10, 0), ("a", 30, 1), ("a", 50, 2), ("b", 40, 0)]
    assert feed(spark, output) == [(1, "add", *token) for token in first_day_tokens]

    run_batch(4, mint(45, 1), mint(60, 3, "B"))
    for _ in range(2):
        registry.publish_changes(spark, output)
    assert feed(spark, output)[4:] == [
        (2, "add", "a", 20, 1),
        (2, "add", "a", 30, 2),
        (2, "add", "a", 45, 3),
        (2, "add", "a", 50, 4),
        (2, "retract", "a", 30, 1),
        (2, "retract", "a", 50, 2),
        (3, "add", "b", 60, 1),
    ]
    batch_tokens = collect_sorted_rows(
        tokens(spark.read.parquet(str(tmp_path / "mint_log"))), *TOKEN_COLUMNS
    )
    assert (
        apply_change_feed(feed(spark, output))
        == collect_sorted_rows(table.read(), *TOKEN_COLUMNS)
        == batch_tokens
    )


def test_changes_are_not_published_until_day_ends(spark, land, output):
    mints_stream = land("mint_log", mint(1, 1), mint(2, 100_000), mint(3, 100_001))
    registry.keep_registry(mints_stream, output, STREAM_SETTINGS).awaitTermination()
    assert feed(spark, output) == [(1, "add", "a", 1, 0)]
    assert registry.registry_table(spark, output).read().count() == 3
