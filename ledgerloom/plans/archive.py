"""Jobs that store, merge, export, validate and summarize the activity archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import lenient_long
from ledgerloom.operators import id_sets, quality, sketches
from ledgerloom.operators.accounts import key_figures
from ledgerloom.operators.activity import normalize_records, typed, union_batches
from ledgerloom.operators.batches import compute_batch_boundaries, split_by_time
from ledgerloom.operators.ranking import CHART_BARS, SNAPSHOT_SIZE, chart_series, newest
from ledgerloom.operators.records import RECORD_KEY, to_versions, merge_versions
from ledgerloom.sources.filesystem import check_no_source_overlap
from ledgerloom.sources.layout import JSON_LINES, Layout, sharded_layout
from ledgerloom.sources.stored import StoredTable, generate_batch_name, replace_table
from ledgerloom.workspace import spooled

MERGE_BATCHES = 3
_STORE_KEY = (*RECORD_KEY, id_sets.BLOCK)
_COUNTED = f"{id_sets.SCHEMA}, batch STRING"
_BY_CHAIN_AND_FEED = Layout(partition_by=("chain_id", "feed"))


def store_parquet(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite the Parquet table ``activity``, partitioned by chain and feed, and return it."""
    check_no_source_overlap(output, raw)
    return replace_table(typed(raw), f"{output}/activity", _BY_CHAIN_AND_FEED)


def export_json_lines(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite ``activity_jsonl`` with the typed records as JSON Lines, and return them."""
    check_no_source_overlap(output, raw)
    return replace_table(typed(raw), f"{output}/activity_jsonl", JSON_LINES)


def merge_batch(raw: DataFrame, output: str) -> None:
    """Upsert fetched rows into ``record_store``. Batches may overlap and arrive in any order.

    A bitmap of all merged ``seq`` values is written in the same commit as the records, so
    duplicate rows are skipped regardless of their batch. Only the pages affected by a batch are
    read, and only its changes are written.
    """
    versions = to_versions(typed(raw))
    batch_ids = spooled(id_sets.build_id_set(raw, "seq"))
    incoming = union_batches(versions, batch_ids)
    path = f"{output}/record_store"
    layout = sharded_layout(*_STORE_KEY)
    store = StoredTable(raw.sparkSession, path, incoming.schema, _STORE_KEY, layout)
    existing = spooled(store.read_keys(incoming))
    merged_ids = existing.select(id_sets.BLOCK, id_sets.BITS).dropna()
    affected = _exclude_id_set_rows(existing)
    if not _has_only_new_ids(raw, batch_ids, merged_ids):
        versions = spooled(
            id_sets.exclude_members(versions, "seq", merged_ids).dropDuplicates(["seq"])
        )
        join_key = F.struct(*RECORD_KEY).alias("record")
        affected = affected.select("*", join_key).join(
            versions.select(join_key), "record", "semi"
        )
        affected = affected.drop("record")
        batch_ids = id_sets.build_id_set(versions, "seq")
    records = merge_versions(versions.unionByName(affected))
    updated_ids = id_sets.union_id_sets(
        batch_ids.union(merged_ids.join(batch_ids, id_sets.BLOCK, "semi"))
    )
    store.upsert(union_batches(records, updated_ids))


def _has_only_new_ids(raw: DataFrame, ids: DataFrame, merged_ids: DataFrame) -> bool:
    """Check that every row has a unique ID not in ``merged_ids``, by counting new bitmap bits."""
    joined = ids.join(
        merged_ids.withColumnRenamed(id_sets.BITS, "old_bits"), id_sets.BLOCK, "left"
    )
    new_bits = F.col(id_sets.BITS).bitwiseAND(
        F.bitwise_not(F.coalesce("old_bits", F.lit(0)))
    )
    return (joined.agg(F.sum(F.bit_count(new_bits))).first()[0] or 0) == raw.count()


def _exclude_id_set_rows(stored: DataFrame) -> DataFrame:
    return stored.where(F.isnull(id_sets.BLOCK)).drop(id_sets.BLOCK, id_sets.BITS)


def merge_archive(
    raw: DataFrame, output: str, n_batches: int = MERGE_BATCHES
) -> DataFrame:
    """Merge a full archive in batches split by fetch time, and return the current records.

    Rerunning after an interruption, or after the archive has grown, merges only new rows.
    """
    for batch in split_by_time(
        raw, "fetched_at", compute_batch_boundaries(raw, "fetched_at", n_batches)
    ):
        merge_batch(batch, output)
    return read_current_records(raw.sparkSession, output)


def read_current_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the current version of every record merged by ``merge_batch``."""
    stored = StoredTable.open(spark, f"{output}/record_store").read()
    return _exclude_id_set_rows(stored).drop("unhashed_seq")


def check_amounts(raw: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Validate each account feed's amounts and write the invalid rows to ``bad_amounts``.

    With ``strict``, an invalid amount, a missing value column or empty input raises ValueError.
    """
    if strict:
        quality.validate_amounts(raw)
    if "value_raw" not in raw.columns:
        raw = raw.withColumn("value_raw", F.lit(None).cast("string"))
    replace_table(raw.where(quality.has_invalid_amount()), f"{output}/bad_amounts")
    return quality.classify_amounts(normalize_records(raw))


def chart_latest_records(
    raw: DataFrame, output: str, n: int = SNAPSHOT_SIZE, k: int = CHART_BARS
) -> DataFrame:
    """Overwrite ``snapshot`` with the latest ``n`` records overall, and return its ``k`` largest."""
    check_no_source_overlap(output, raw)
    timestamped = raw.withColumn("epoch_s", lenient_long(F.col("time_stamp")))
    snapshot = replace_table(
        typed(newest(timestamped, (), n)), f"{output}/snapshot", JSON_LINES
    )
    return chart_series(snapshot, (), k)


def export_account_kpis(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite ``key_figures`` with one JSON line of KPIs per watched account, and return them."""
    return replace_table(key_figures(typed(raw)), f"{output}/key_figures", JSON_LINES)


def count_active_addresses(raw: DataFrame, output: str) -> DataFrame:
    """Merge a batch into the stored daily sketches, and estimate active addresses for all periods.

    Late-arriving rows update their own day, and monthly and total estimates never rescan old rows.
    Batches may overlap: ``counted_rows`` tracks every ``seq``, so duplicate rows are skipped. That
    table is written first, and its entries apply only once their batch commits to the sketches.
    """
    spark = raw.sparkSession
    batch = generate_batch_name()
    schema = sketches.build_daily_address_sketches(normalize_records(raw)).schema
    sketch_table = StoredTable(
        spark, f"{output}/address_sketches", schema, sketches.DAY_KEY
    )
    block_layout = sharded_layout(id_sets.BLOCK)
    counted_table = StoredTable(
        spark, f"{output}/counted_rows", _COUNTED, layout=block_layout
    )
    seen_ids = counted_table.read_keys(id_sets.build_id_set(raw, "seq"))
    new_rows = id_sets.exclude_members(
        raw, "seq", seen_ids.where(F.col("batch").isin(sorted(sketch_table.batches())))
    )
    daily_sketches = spooled(
        sketches.build_daily_address_sketches(normalize_records(new_rows))
    )
    counted_table.append(
        id_sets.build_id_set(new_rows, "seq").withColumn("batch", F.lit(batch)), batch
    )
    sketch_table.upsert(
        sketches.merge_daily_sketches(
            daily_sketches.unionByName(sketch_table.read_keys(daily_sketches))
        ),
        batch,
    )
    return sketches.estimate_active_addresses(sketch_table.read())
