"""Find pairs of watched accounts with similar sets of counterparty addresses.

The search is exact and uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008). With every set sorted by ascending address frequency, two
similar sets must share an address in their prefixes. Exchanges and routers, which nearly every
account interacts with, sort last and so never generate candidate pairs on their own.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import ACCOUNT_KEY, get_distinct_addresses
from ledgerloom.operators.grouped import lookup, running_sum, with_running_aggregates
from ledgerloom.session import rows_per_slice
from ledgerloom.workspace import checkpoint_eagerly, spooled

MIN_ADDRESSES = 5
MIN_SIMILARITY = Fraction(1, 2)

_ADDRESS_KEY = ("address", "chain_id")


def find_similar_pairs(
    df: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_addresses: int = MIN_ADDRESSES,
) -> DataFrame:
    """Find all same-chain account pairs whose address sets meet the Jaccard ``threshold``.

    Accounts with identical sets are deduplicated for the search and expanded again in the result.
    """
    counterparties = get_distinct_addresses(df).where(
        F.col("address") != F.col("account")
    )
    counterparties = checkpoint_eagerly(counterparties.select(*ACCOUNT_KEY, "address"))
    accounts = _with_set_representatives(counterparties, min_addresses)
    representatives = accounts.where(F.col("account") == F.col("model")).drop("model")
    self_pairs = representatives.select(*ACCOUNT_KEY, "account", "size", F.lit(1.0))
    pairs = _find_verified_pairs(
        _order_addresses_by_frequency(counterparties, representatives), threshold
    ).union(self_pairs)

    pairs = pairs.withColumnsRenamed({"account": "model", "partner": "other_model"})
    account_pairs = checkpoint_eagerly(
        lookup(pairs, accounts.drop("size"), ["model", "chain_id"], "inner")
    )
    partners = accounts.select(
        F.col("model").alias("other_model"),
        "chain_id",
        F.col("account").alias("partner"),
    )
    is_unique_pair = (F.col("model") != F.col("other_model")) | (
        F.col("account") < F.col("partner")
    )
    expanded_pairs = _salted_join(account_pairs, partners, ["other_model", "chain_id"])
    return expanded_pairs.where(is_unique_pair).select(
        "chain_id",
        F.least("account", "partner").alias("account_a"),
        F.greatest("account", "partner").alias("account_b"),
        "n_shared",
        "similarity",
    )


def _with_set_representatives(
    counterparties: DataFrame, min_addresses: int
) -> DataFrame:
    """Return each account's set ``size`` and ``model``, the lowest account with the same set."""
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "address")) for seed in range(2))
    )
    sets = counterparties.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    sets = sets.where(F.col("size") >= min_addresses)
    set_key = ["fingerprint", "size", "chain_id"]
    representatives = sets.groupBy(*set_key).agg(F.min("account").alias("model"))
    return spooled(lookup(sets, representatives, set_key, "inner").drop("fingerprint"))


def _find_verified_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    candidates = _candidates(members, threshold)
    overlaps = (
        lookup(
            candidates, members.select(*ACCOUNT_KEY, "address"), ACCOUNT_KEY, "inner"
        )
        .transform(
            lookup,
            members.select(F.col("account").alias("partner"), *_ADDRESS_KEY),
            ["partner", *_ADDRESS_KEY],
            "semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
    )
    n_shared = F.col("n_shared")
    union_size = F.col("size") + F.col("partner_size") - n_shared
    similar_pairs = overlaps.where(
        n_shared * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        *ACCOUNT_KEY, "partner", n_shared, (n_shared / union_size).alias("similarity")
    )


def _order_addresses_by_frequency(
    counterparties: DataFrame, set_sizes: DataFrame
) -> DataFrame:
    """Return the addresses each account shares with other accounts, with its set's ``size``.

    ``remaining`` counts the set's addresses from this one onward, in ascending frequency order.
    """
    counterparties = lookup(counterparties, set_sizes, ACCOUNT_KEY, "inner")
    frequencies = counterparties.groupBy(*_ADDRESS_KEY).agg(
        F.count("*").alias("popularity")
    )
    shared_addresses = frequencies.where(F.col("popularity") > 1)
    address_ids = checkpoint_eagerly(
        shared_addresses.withColumn("address_id", F.monotonically_increasing_id())
    )
    members = checkpoint_eagerly(
        lookup(counterparties, address_ids, _ADDRESS_KEY, "inner")
    )
    frequency_desc = [F.bitwise_not("popularity"), F.col("address_id")]
    ranked = with_running_aggregates(
        members, ACCOUNT_KEY, frequency_desc, {"commoner": running_sum(F.lit(1))}
    )
    return spooled(
        ranked.select(
            *ACCOUNT_KEY, "address", "size", (F.col("commoner") + 1).alias("remaining")
        )
    )


def _candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of an ``account`` and a ``partner`` whose set is at least as large.

    Sets of sizes a and b qualify only if they share (a + b) * t / (1 + t) addresses, all at or
    after their first common address in both sets. This bounds the prefix lengths. A pair's overlap
    is at most its prefix overlap plus the shorter remainder after the last prefix match.
    """
    overlap_ratio = threshold / (1 + threshold)
    size = F.col("size")
    remaining = F.col("remaining")
    account_prefixes = members.where(
        remaining * overlap_ratio.denominator >= size * 2 * overlap_ratio.numerator
    )
    partner_prefixes = members.where(
        remaining * threshold.denominator >= size * threshold.numerator
    ).select(
        *_ADDRESS_KEY,
        F.col("account").alias("partner"),
        size.alias("partner_size"),
        remaining.alias("partner_remaining"),
    )
    partner_size = F.col("partner_size")
    is_smaller = (size < partner_size) | (
        (size == partner_size) & (F.col("account") < F.col("partner"))
    )
    min_remaining = F.least(remaining, "partner_remaining")

    def meets_min_overlap(n_shared: Column) -> Column:
        return (
            n_shared * overlap_ratio.denominator
            >= (size + partner_size) * overlap_ratio.numerator
        )

    return (
        _salted_join(account_prefixes, partner_prefixes, _ADDRESS_KEY)
        .where(is_smaller & meets_min_overlap(min_remaining))
        .groupBy(*ACCOUNT_KEY, "size", "partner", "partner_size")
        .agg((F.count("*") + F.min(min_remaining) - 1).alias("at_most"))
        .where(meets_min_overlap(F.col("at_most")))
        .drop("at_most")
    )


def _salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many join, salting the join keys that are skewed in ``left``."""
    bucket_size = isqrt(rows_per_slice(left.sparkSession))
    salt_counts = left.groupBy(*on).agg(
        F.ceil(F.count("*") / bucket_size).alias("n_lanes")
    )
    account_salt = F.pmod(F.xxhash64("account"), "n_lanes")
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_lanes") - 1))
    salted_left, salted_right = (
        lookup(side, salt_counts, on, "inner").withColumn("lane", salt).drop("n_lanes")
        for side, salt in ((left, account_salt), (right, all_salts))
    )
    return lookup(salted_left, salted_right, [*on, "lane"], "inner")
