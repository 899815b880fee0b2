"""Validation of user-entered addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import address_failure, is_address

RUN_ADDRESS_FIELDS = ("account", "contract", "recipient")


def validate_address_fields(
    df: DataFrame,
    id_cols: Sequence[str] = ("run_id",),
    fields: Sequence[str] = RUN_ADDRESS_FIELDS,
) -> DataFrame:
    """Return one row per input row and field, with its first error or valid lowercased address."""
    unpivoted = df.unpivot(list(id_cols), list(fields), "field_name", "text")
    is_valid = F.col("reason").isNull()
    return unpivoted.withColumn("reason", address_failure(F.col("text"))).select(
        *id_cols,
        "field_name",
        is_valid.alias("is_valid"),
        "reason",
        F.when(is_valid, F.lower("text")).alias("address"),
    )


def filter_valid_addresses(df: DataFrame, *fields: str) -> DataFrame:
    """Keep rows where all ``fields`` are valid addresses, and lowercase those fields."""
    for field in fields:
        df = df.where(is_address(F.col(field)))
    return df.withColumns({field: F.lower(field) for field in fields})
