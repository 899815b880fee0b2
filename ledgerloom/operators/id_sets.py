"""Integer id sets stored as bitmap tables, used to track which rows a job has ingested.

Each row covers an ``id_block`` of 64 consecutive ids, with ``id_bits`` as the membership bitmask.
Sequential ids therefore need one row per 64 ids, and sparse ids need at most one row each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.grouped import lookup

BLOCK, BITS = "id_block", "id_bits"
SCHEMA = f"{BLOCK} BIGINT, {BITS} BIGINT"

_OFFSET_BITS = 6


def build_id_set(df: DataFrame, id_col: str) -> DataFrame:
    """Build a set from the non-null ids in ``id_col``."""
    members = df.where(F.isnotnull(id_col))
    return union_id_sets(
        members.select(_block_index(id_col).alias(BLOCK), _bit_mask(id_col).alias(BITS))
    )


def union_id_sets(masks: DataFrame) -> DataFrame:
    """Merge the rows of any number of sets into a single set with one row per block."""
    return masks.groupBy(BLOCK).agg(F.bit_or(BITS).alias(BITS))


def exclude_members(df: DataFrame, id_col: str, id_sets: DataFrame) -> DataFrame:
    """Return the rows whose ``id_col`` is not in any of ``id_sets``."""
    masks = union_id_sets(id_sets).toDF("_id_block", "_id_bits")
    joined = lookup(
        df.withColumn("_id_block", _block_index(id_col)), masks, ["_id_block"]
    )
    is_member = F.col("_id_bits").bitwiseAND(_bit_mask(id_col)) != 0
    return joined.where(~is_member.eqNullSafe(True)).drop(*masks.columns)


def with_membership(
    df: DataFrame, id_col: str, id_set: DataFrame, output_col: str
) -> DataFrame:
    """Flag whether ``id_col`` is in ``id_set``, which must be one set small enough to broadcast."""
    masks = F.broadcast(id_set.toDF("_id_block", "_id_bits"))
    joined = df.join(masks, _block_index(id_col) == F.col("_id_block"), "left")
    is_member = F.col("_id_bits").bitwiseAND(_bit_mask(id_col)) != 0
    return joined.withColumn(output_col, is_member.eqNullSafe(True)).drop(
        *masks.columns
    )


def _block_index(id_col: str) -> Column:
    return F.shiftright(F.col(id_col).cast("bigint"), _OFFSET_BITS)


def _bit_mask(id_col: str) -> Column:
    bit_offset = F.pmod(F.col(id_col), F.lit(1 << _OFFSET_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
