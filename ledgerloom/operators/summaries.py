"""Build dashboard data: records formatted for display and a short summary per export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import format_ether
from ledgerloom.functions.text import lower_non_empty, null_if_empty
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, with_amounts
from ledgerloom.operators.export_lines import RECORD_ORDER, is_record, read_lines
from ledgerloom.operators.grouped import top_n
from ledgerloom.operators.ranking import collect_ordered

DISPLAY_DECIMALS = 6
SAMPLE_SIZE = 5
LISTED_ADDRESSES = 8

DISPLAY_COLUMNS = (
    "tx_hash",
    "from_address",
    "to_address",
    "value_eth",
    "block_text",
    "time_text",
)
_DISPLAY_FIELDS = (
    "tx_hash",
    "tx_hash_alias",
    "from_address",
    "to_address",
    "value_raw",
    "block_number",
    "time_stamp",
    "time_stamp_alias",
)


def to_display_records(files: DataFrame) -> DataFrame:
    """Format the records of export files as display text, falling back to the alias fields."""
    return _format_for_display(read_lines(files, _DISPLAY_FIELDS).where(is_record()))


def _format_for_display(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    empty = F.lit("")
    return with_amounts(records).select(
        *passthrough_cols,
        "run_id",
        *RECORD_ORDER,
        F.coalesce(null_if_empty(F.col("tx_hash")), "tx_hash_alias", empty).alias(
            "tx_hash"
        ),
        F.coalesce("from_address", empty).alias("from_address"),
        F.coalesce("to_address", empty).alias("to_address"),
        format_ether(F.col("value_wei"), DISPLAY_DECIMALS).alias("value_eth"),
        F.col("block_number").alias("block_text"),
        F.coalesce(null_if_empty(F.col("time_stamp")), "time_stamp_alias").alias(
            "time_text"
        ),
    )


def summarise_exports(files: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Build one document per run with its first records, their addresses and ``metrics``.

    The latest block comes from the first record, since exports are ordered newest first.
    """
    records = read_lines(files, _DISPLAY_FIELDS).where(is_record())
    first_records = top_n(records, ["run_id"], RECORD_ORDER, sample_size, "position")
    display_records = _format_for_display(first_records, "position")
    samples = display_records.groupBy("run_id").agg(
        collect_ordered(F.struct(*DISPLAY_COLUMNS)).alias("transactions"),
        F.min_by("file_name", "position").alias("data_file"),
    )
    metrics = F.struct(
        F.array_size("transactions").cast("bigint").alias("sample_size"),
        F.array_size("addresses").cast("bigint").alias("unique_addresses"),
        F.get("transactions.block_text", 0).alias("latest_block"),
        "data_file",
    )
    return samples.withColumn(
        "addresses", _distinct_addresses(F.col("transactions"))
    ).select(
        "run_id",
        metrics.alias("metrics"),
        F.slice("addresses", 1, LISTED_ADDRESSES).alias("addresses"),
        "transactions",
    )


def summarise_snapshots(
    snapshots: DataFrame,
    group_cols: Sequence[str] = ACCOUNT_FEED_KEY,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Build one flat summary per snapshot of typed records from its first ``sample_size`` rows."""
    record = F.struct(
        "position", "seq", "block_number", "tx_hash", "from_address", "to_address"
    )
    samples = snapshots.groupBy(*group_cols).agg(
        F.count("*").alias("snapshot_size"),
        F.sort_array(
            F.collect_list(F.when(F.col("position") <= sample_size, record))
        ).alias("rows"),
    )
    return samples.withColumn("addresses", _distinct_addresses(F.col("rows"))).select(
        *group_cols,
        "snapshot_size",
        F.array_size("rows").cast("bigint").alias("sample_size"),
        F.get("rows.seq", 0).alias("latest_seq"),
        F.get("rows.block_number", 0).alias("latest_block"),
        F.array_size("addresses").cast("bigint").alias("unique_addresses"),
        F.array_join(F.slice("addresses", 1, LISTED_ADDRESSES), ",").alias("addresses"),
        F.array_join("rows.tx_hash", ",", "").alias("hashes"),
    )


def _distinct_addresses(sample: Column) -> Column:
    addresses = F.transform(
        F.concat(sample["from_address"], sample["to_address"]), lower_non_empty
    )
    return F.sort_array(F.array_distinct(F.array_compact(addresses)))
