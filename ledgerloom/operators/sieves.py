"""Split off the rows for a small set of keys so that all other rows can skip a shuffle.

Only hashes are shuffled to find those keys. The filter is a fixed-size bitmap, like a Bloom filter
with one hash function, so it fits in every task regardless of the number of keys. Slot collisions
cause false positives. Callers process matching rows exactly, so a saturated filter only loses the
performance benefit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import id_sets
from ledgerloom.workspace import spooled

# About one million 64-bit masks.
_SLOTS = 2**26


class MembershipFilter:
    """Approximate membership filter, built eagerly from the single column of ``hashes``.

    False positives are possible, but false negatives are not.
    """

    def __init__(self, hashes: DataFrame):
        slots = hashes.toDF("hash").select(_slot(F.col("hash")))
        self.masks = spooled(id_sets.build_id_set(slots, "_slot"))

    def caught(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` may be in the filter."""
        return self._marked(df, key_hash).where("_is_caught").drop("_is_caught")

    def passed(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` is definitely not in the filter."""
        return self._marked(df, key_hash).where("NOT _is_caught").drop("_is_caught")

    def _marked(self, df: DataFrame, key_hash: Column) -> DataFrame:
        df_with_slot = df.select("*", _slot(key_hash))
        return id_sets.with_membership(
            df_with_slot, "_slot", self.masks, "_is_caught"
        ).drop("_slot")


def _slot(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_SLOTS - 1).alias("_slot")
