"""Tests for the confirmation and correction streams. All submissions and receipts are synthetic."""

import json

import pytest

from ledgerloom.operators.sends import resolve_submissions
from ledgerloom.streaming import confirmations, corrections, send_timers
from ledgerloom.streaming.landing import StreamSettings
from tests.helpers import at, collect_sorted_rows, tx_hash

SECONDS_PER_DAY = 86_400
STREAM_SETTINGS = StreamSettings(state_partitions=2)


def make_submission(submission_id, seconds, hashed=None):
    return {
        "submission_id": submission_id,
        "send_log": tx_hash(hashed or submission_id),
        "sent_at": at(seconds),
    }


def poll(poll_id, hashed, seconds, **receipt_fields):
    body = json.dumps({"logs": [], **receipt_fields})
    return {
        "poll_id": poll_id,
        "tx_hash": tx_hash(hashed),
        "seen_at": at(seconds),
        "body": body,
    }


@pytest.fixture
def confirm(spark, land, output, tmp_path, run_with_a_stop):
    """Provide a function that writes input rows and a clock tick, then runs the stream.

    The function returns all outcomes and the number of keys in the state store.
    """

    def run_batch(now, submissions, polls, stop_after=None):
        land("submissions", *submissions)
        land("receipts", *polls)
        ticks_dir, queries = str(tmp_path / "ticks"), []
        tick_df = spark.createDataFrame([(at(now),)], confirmations.TICK_SCHEMA)
        tick_df.coalesce(1).write.mode("append").parquet(ticks_dir)

        def start_query():
            ticks_stream = spark.readStream.schema(confirmations.TICK_SCHEMA).parquet(
                ticks_dir
            )
            queries.append(
                confirmations.start_confirmations_stream(
                    str(tmp_path), ticks_stream, output, STREAM_SETTINGS
                )
            )
            return queries[-1]

        if stop_after:
            run_with_a_stop(start_query, after=stop_after)
        else:
            start_query().awaitTermination()
        outcomes_df = confirmations.outcomes_table(spark, output).read()
        (state_operator,) = queries[-1].lastProgress.stateOperators
        return (
            collect_sorted_rows(outcomes_df, "submission_id", "outcome", "poll_id"),
            state_operator.numRowsTotal,
        )

    return run_batch


def compute_batch_outcomes(spark, landing_dir):
    input_dfs = (
        spark.read.parquet(str(landing_dir / name))
        for name in ("submissions", "receipts")
    )
    return collect_sorted_rows(
        resolve_submissions(*input_dfs).distinct(),
        "submission_id",
        "outcome",
        "poll_id",
    )


def test_timeouts_are_per_submission_and_unaffected_by_future_dated_polls(
    spark, confirm, tmp_path
):
    large_poll_id = 2**60 + 1
    first = (1, "confirmed", large_poll_id)
    second = (2, "confirmed", 2)
    third = (3, "pending", None)
    future_polls = [
        poll(8, 8, SECONDS_PER_DAY) | {"body": "null"},
        poll(9, 9, SECONDS_PER_DAY),
    ]
    # Both receipts fall at the start of a time bucket, so the previous bucket stores them too.
    assert confirm(-5, [], [poll(large_poll_id, 1, 5), *future_polls]) == ([], 4)
    submissions = [
        make_submission(1, 0),
        make_submission(2, 0),
        make_submission(3, 0),
        make_submission(4, 100),
    ]
    assert confirm(10, submissions, [], stop_after=1) == ([first], 5)
    assert confirm(181, [], [poll(2, 2, 180)]) == ([first, second, third], 3)
    outcomes, n_state_keys = confirm(2 * SECONDS_PER_DAY, [], [], stop_after=1)
    assert (outcomes, n_state_keys) == (compute_batch_outcomes(spark, tmp_path), 0)


def test_late_rows_correct_previously_resolved_outcomes(
    spark, confirm, stored, tmp_path
):
    outcomes, _ = confirm(
        9000,
        [make_submission(1, 0), make_submission(2, 0), make_submission(3, 0)],
        [poll(5, 2, 50)],
    )
    assert outcomes == [(1, "pending", None), (2, "confirmed", 5), (3, "pending", None)]

    late_submissions = [make_submission(4, 20, hashed=2), make_submission(2, 0)]
    late_polls = [
        poll(6, 1, 7),
        poll(7, 2, 10, status="0x0"),
        poll(8, 3, 181),
        poll(5, 2, 50),
    ]
    outcomes, n_state_keys = confirm(9001, late_submissions, late_polls, stop_after=2)
    assert (outcomes, n_state_keys) == (compute_batch_outcomes(spark, tmp_path), 0)
    assert stored(
        "corrections", "submission_id", "field", "old_value", "new_value"
    ) == [
        (1, "outcome", "pending", "confirmed"),
        (1, "poll_id", None, "6"),
        (2, "outcome", "confirmed", "reverted"),
        (2, "poll_id", "5", "7"),
    ]


def test_earliest_receipt_takes_precedence_when_both_are_on_time(confirm):
    assert confirm(-5, [make_submission(1, 0)], [poll(7, 1, 50)])[0] == [
        (1, "confirmed", 7)
    ]
    assert confirm(60, [], [poll(8, 1, 20, status="0x0")]) == ([(1, "reverted", 8)], 0)


def test_outcomes_are_updated_after_confirmation_timeout(
    spark, land, output, stored, tmp_path, run_with_a_stop
):
    def run_batch(submissions, polls, stop_after):
        land("submissions", *submissions)
        land("receipts", *polls)
        args = (spark, str(tmp_path), output, STREAM_SETTINGS)
        run_with_a_stop(corrections.correct_live, *args, after=stop_after)
        return stored(
            "sends", "wait_outcome", "final_outcome", "block_number", "is_corrected"
        )

    on_time_outcome = ("confirmed", "confirmed", None, False)
    assert run_batch([make_submission(1, 0)], [poll(1, 2, 3)], 1) == [
        ("pending", "pending", None, False)
    ]
    post_timeout_poll = poll(2, 1, SECONDS_PER_DAY, blockNumber="0x7")
    assert run_batch([make_submission(2, 0)], [post_timeout_poll], 2) == [
        on_time_outcome,
        ("pending", "confirmed", 7, True),
    ]
    reorg_poll = poll(3, 1, 2 * SECONDS_PER_DAY, blockNumber="0x9", status="0x0")
    polls = [reorg_poll, poll(4, 1, 9), post_timeout_poll]
    assert run_batch([make_submission(1, 0)], polls, 3) == [
        on_time_outcome,
        ("confirmed", "reverted", 9, True),
    ]
    assert stored("corrections", "batch", "field", "old_value", "new_value") == [
        ("stream.1", "final_outcome", "pending", "confirmed"),
        ("stream.2", "final_outcome", "confirmed", "reverted"),
        ("stream.2", "wait_outcome", "pending", "confirmed"),
    ]


def test_submissions_sharing_state_key_time_out_independently(
    spark, confirm, tmp_path, monkeypatch
):
    monkeypatch.setattr(send_timers, "_BUCKETS", 2)
    submissions = [make_submission(i, 10 * i) for i in range(1, 61)]
    outcomes, n_state_keys = confirm(285, submissions, [poll(1, 40, 401)])
    assert set(outcomes) == {
        (40, "confirmed", 1),
        *((i, "pending", None) for i in range(1, 11)),
    }
    assert n_state_keys == 2
    polls = [poll(i, i, 10 * i + 179 + i % 3) for i in range(20, 61)]
    assert confirm(SECONDS_PER_DAY, [], polls) == (
        compute_batch_outcomes(spark, tmp_path),
        0,
    )
