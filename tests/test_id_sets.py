import random

from ledgerloom.operators import id_sets
from ledgerloom.plans import archive
from ledgerloom.sources.stored import StoredTable
from tests.helpers import assert_same_rows, at, collect_sorted_rows, table, tx_hash


def ids(spark, values):
    return spark.createDataFrame(
        [(value, "own") for value in values], "n BIGINT, id_bits STRING"
    )


def test_membership_matches_python_sets(spark):
    rng = random.Random(1)
    candidate_ids = [
        *range(-200, 200),
        -(2**63),
        -(2**63) + 63,
        2**63 - 64,
        2**63 - 1,
        None,
    ] * 2
    first_ids = [*rng.sample(candidate_ids, 150), 63, -1, None]
    second_ids = [*rng.sample(candidate_ids, 150), 2**63 - 1]
    members_df = id_sets.build_id_set(ids(spark, first_ids), "n").union(
        id_sets.build_id_set(ids(spark, second_ids), "n")
    )
    member_ids = {*first_ids, *second_ids} - {None}
    remaining_df = id_sets.exclude_members(ids(spark, candidate_ids), "n", members_df)
    assert_same_rows(
        collect_sorted_rows(remaining_df),
        [(value, "own") for value in candidate_ids if value not in member_ids],
    )


def test_empty_set_excludes_no_rows(spark):
    empty_set_df = id_sets.build_id_set(ids(spark, [None]), "n")
    assert empty_set_df.isEmpty()
    assert collect_sorted_rows(
        id_sets.exclude_members(ids(spark, [0, 1]), "n", empty_set_df), "n"
    ) == [(0,), (1,)]


def test_record_store_stays_compact_and_replayed_batch_adds_no_rows(spark, output):
    fetches = [
        {"seq": n, "fetched_at": at(n), "tx_hash": tx_hash(n % 2)} for n in range(640)
    ]
    raw_df = table(spark, "activity", fetches)
    archive.merge_batch(raw_df.where("seq % 3 = 0"), output)
    archive.merge_batch(raw_df, output)
    store = StoredTable.open(spark, f"{output}/record_store")
    assert store.read().count() == 2 + 10

    previous_batches = store.batches()
    archive.merge_batch(raw_df, output)
    (replayed_batch,) = store.batches() - previous_batches
    assert store.read_batch(replayed_batch).isEmpty()
    assert (
        collect_sorted_rows(archive.read_current_records(spark, output), "n_versions")
        == [(320,)] * 2
    )
