"""Validate and profile activity data to expose values that lenient casting silently sets to zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import ADDRESS_PATTERN, HASH_PATTERN
from ledgerloom.functions.amounts import sort_key
from ledgerloom.functions.numbers import is_numeric
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY

_DIGITS_PATTERN = r"\A[0-9]++\z"
FIELD_PATTERNS = {
    "block_number": _DIGITS_PATTERN,
    "time_stamp": _DIGITS_PATTERN,
    "value_raw": _DIGITS_PATTERN,
    "gas_price": _DIGITS_PATTERN,
    "tx_hash": HASH_PATTERN,
    "from_address": ADDRESS_PATTERN,
    "to_address": ADDRESS_PATTERN,
}


def has_invalid_amount() -> Column:
    """Check whether ``value_raw`` is non-null but not a numeric string."""
    value = F.col("value_raw")
    return value.isNotNull() & ~is_numeric(value)


def classify_amounts(
    records: DataFrame, group_columns: Sequence[str] = ACCOUNT_FEED_KEY
) -> DataFrame:
    """Classify each group's amounts for charting as 'ok', 'bad_value' or 'no_values'."""
    # Pre-aggregate so most rows go through a hash aggregate; min over strings would need a sort.
    partial_counts = records.groupBy(
        *group_columns,
        F.isnull("value_raw").alias("is_missing"),
        F.when(has_invalid_amount(), F.struct("seq", "value_raw")).alias("bad"),
    ).count()
    counts = partial_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("n_rows"),
        _count_where(F.col("is_missing")).alias("n_missing"),
        _count_where(F.isnotnull("bad")).alias("n_bad"),
        F.min("bad").alias("first_bad"),
    )
    status = (
        F.when(F.col("n_bad") > 0, "bad_value")
        .when(F.col("n_missing") == F.col("n_rows"), "no_values")
        .otherwise("ok")
    )
    return counts.withColumns(
        {
            "first_bad_seq": F.col("first_bad.seq"),
            "first_bad_value": F.col("first_bad.value_raw"),
            "verdict": status,
        }
    ).drop("first_bad")


def validate_amounts(raw_records: DataFrame) -> None:
    """Raise ValueError if ``value_raw`` is missing, the input is empty or an amount is non-numeric."""
    if "value_raw" not in raw_records.columns:
        raise ValueError("The records have no value_raw column.")
    if raw_records.isEmpty():
        raise ValueError("There are no records.")
    invalid_row = raw_records.where(has_invalid_amount()).select("value_raw").first()
    if invalid_row is not None:
        raise ValueError(f"The amount {invalid_row.value_raw!r} is not a number.")


def profile_fields(
    raw_records: DataFrame, group_columns: Sequence[str] = ("chain_id", "feed")
) -> DataFrame:
    """Count null, empty, valid and malformed values per main field, with a malformed example."""
    invalid_values = {
        field: F.when(
            ~F.coalesce(F.col(field).rlike(pattern), F.lit(False)), F.array(field)
        )
        for field, pattern in FIELD_PATTERNS.items()
    }
    # Null out valid values before unpivoting so that most rows aggregate into a few groups.
    partial_counts = (
        raw_records.withColumns(invalid_values)
        .groupBy(*group_columns, *invalid_values)
        .count()
    )
    value = F.get("flaw", 0)
    return (
        partial_counts.unpivot(
            [*group_columns, "count"], list(invalid_values), "field_name", "flaw"
        )
        .groupBy(*group_columns, "field_name")
        .agg(
            _count_where(F.isnotnull("flaw") & value.isNull()).alias("n_null"),
            _count_where(value == "").alias("n_empty"),
            _count_where(F.isnull("flaw")).alias("n_valid"),
            _count_where(value != "").alias("n_malformed"),
            F.min(null_if_empty(value)).alias("example"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def summarize_records(
    records: DataFrame, group_columns: Sequence[str] = ("chain_id", "feed")
) -> DataFrame:
    """Summarize typed records per group: row and account counts, block range and maximum amount."""
    wei = F.col("value_wei")
    return records.groupBy(*group_columns).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account").alias("n_accounts"),
        F.count_if("is_dated").alias("n_dated"),
        F.count_if("is_overflow").alias("n_overflow"),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
        F.max_by(wei, sort_key(wei)).alias("max_wei"),
    )
