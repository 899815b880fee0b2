"""Audit each run's exported records against its request parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import lenient_long
from ledgerloom.functions.text import lower_non_empty
from ledgerloom.operators.export_lines import RECORD_ORDER, is_record, read_lines
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import checkpoint_eagerly

VIOLATION_TYPES = ("foreign", "out_of_range", "repeated")

_AUDITED_FIELDS = (
    "from_address",
    "to_address",
    "block_number",
    "tx_hash",
    "tx_hash_alias",
    "entry_no",
)


def find_record_violations(data_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the position and violations (``faults``) of each record in the given runs.

    A record is 'foreign' if it has a sender and a receiver and neither is the run's account,
    'out_of_range' if its block is outside the requested range, and 'repeated' if an earlier record
    of the run has the same hash and log index.
    """
    sender, receiver, tx_hash, tx_hash_alias = (
        lower_non_empty(F.col(name))
        for name in ("from_address", "to_address", "tx_hash", "tx_hash_alias")
    )
    account = F.lower("account")
    block = lenient_long(F.col("block_number"))
    involves_account = sender.eqNullSafe(account) | receiver.eqNullSafe(account)
    is_in_range = block.between(F.col("start_block"), F.col("end_block"))
    requests = runs.select("run_id", "account", "start_block", "end_block")
    lines = read_lines(data_files, _AUDITED_FIELDS).where(is_record()).drop("line")
    event_key = F.struct(
        "run_id", F.coalesce(tx_hash, tx_hash_alias).alias("hash"), "entry_no"
    )
    records = checkpoint_eagerly(
        lookup(lines, requests, ["run_id"], "inner").select(
            event_key.alias("event"),
            F.struct(*RECORD_ORDER).alias("place"),
            (sender.isNotNull() & receiver.isNotNull() & ~involves_account).alias(
                "foreign"
            ),
            ((block > 0) & ~is_in_range).alias("out_of_range"),
        )
    )
    has_hash = F.isnotnull("event.hash")
    first_seen = (
        records.where(has_hash)
        .groupBy("event")
        .agg(F.min("place").alias("first_place"))
    )
    violations = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in VIOLATION_TYPES))
    )
    return (
        lookup(records, first_seen, ["event"])
        .withColumn("repeated", F.col("place") > F.col("first_place"))
        .select("event.run_id", "place.*", violations.alias("faults"))
    )


def summarize_audit(
    data_files: DataFrame, runs: DataFrame, audited_records: DataFrame
) -> DataFrame:
    """Count violations per given run with a data file, and label it 'empty', 'faulty' or 'ok'."""
    exported_runs = runs.select("run_id").join(
        data_files.select("run_id").distinct(), "run_id", "semi"
    )
    counts = (
        F.count_if(F.array_contains("faults", name)).alias(f"n_{name}")
        for name in VIOLATION_TYPES
    )
    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(F.col("n_faulty") > 0, "faulty")
        .otherwise("ok")
    )
    return (
        audited_records.unionByName(exported_runs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.count("faults").alias("n_records"),
            *counts,
            F.count_if(F.array_size("faults") > 0).alias("n_faulty"),
        )
        .withColumn("verdict", status)
    )
