"""Reassign token ids when mints are logged out of order.

A late-arriving mint takes an id in the middle of its contract's sequence and shifts every later id
up by one. Only the affected *tails* are processed: a contract's tokens from its earliest new mint on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.grouped import lookup, running_sum, with_running_aggregates
from ledgerloom.workspace import spooled

CONTRACT_DAY_KEY = ("contract", "booked_on")


def reassign_token_ids(
    new_mints: DataFrame, tails: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return the new mints and the tokens they shift, each with its new ``token_id``.

    ``supplies`` holds each contract's ``supply`` before the new mints.
    """
    combined = union_batches(tails, new_mints)
    tail_counts = tails.groupBy("contract").count()
    first_ids = supplies.join(tail_counts, "contract", "left").select(
        "contract", (F.col("supply") - F.coalesce("count", F.lit(0))).alias("first_id")
    )
    numbered = with_running_aggregates(
        combined, ["contract"], ["mint_seq"], {"place": running_sum(F.lit(1))}
    )
    token_id = F.coalesce("first_id", F.lit(0)) + F.col("place")
    changed = lookup(numbered, first_ids, ["contract"]).where(
        ~token_id.eqNullSafe(F.col("token_id"))
    )
    return changed.withColumn("token_id", token_id).drop("place", "first_id")


def aggregate_daily_mints(mints: DataFrame, existing_stats: DataFrame) -> DataFrame:
    """Merge mints into the existing ``n_mints`` and ``first_seq`` per contract and ``booked_on``."""
    new_stats = mints.select(
        *CONTRACT_DAY_KEY, F.lit(1).alias("n_mints"), F.col("mint_seq")
    )
    return (
        existing_stats.unionByName(new_stats.withColumnRenamed("mint_seq", "first_seq"))
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(F.sum("n_mints").alias("n_mints"), F.min("first_seq").alias("first_seq"))
    )


def with_closing_supply(daily_stats: DataFrame, supplies: DataFrame) -> DataFrame:
    """Add the end-of-day ``supply`` for a contract's latest days, derived from its current supply."""
    latest_first = Window.partitionBy("contract").orderBy(F.desc("booked_on"))
    minted_since = F.sum("n_mints").over(latest_first) - F.col("n_mints")
    return daily_stats.join(supplies, "contract").withColumn(
        "supply", F.col("supply") - minted_since
    )


def build_daily_changelog(tails: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Build the registry changelog for each given day, as rows that 'add' or 'retract' a token id.

    Each token is joined only to the days that changed it. The tokens changed on a day are the last
    in the contract as of that day, so old and new ids are derived by counting back from the supply.
    """
    day_struct = F.struct(
        F.col("booked_on").alias("change_date"), "first_seq", "n_mints", "supply"
    )
    days_by_contract = daily_stats.groupBy("contract").agg(
        F.collect_list(day_struct).alias("days")
    )

    def affects_token(day: Column) -> Column:
        return (day["first_seq"] <= F.col("mint_seq")) & (
            day["change_date"] >= F.col("booked_on")
        )

    token_cols = ("contract", "mint_seq", "booked_on", "owner", "token_uri")
    token_days = lookup(tails, days_by_contract, ["contract"], "inner")
    token_days = spooled(
        token_days.select(*token_cols, F.inline(F.filter("days", affects_token)))
    )

    existed_before = F.col("booked_on") < F.col("change_date")
    aggregates = {
        "n_later": running_sum(F.lit(1)),
        "n_later_before": running_sum(existed_before.cast("bigint")),
    }
    counted = with_running_aggregates(
        token_days, ["contract", "change_date"], [F.bitwise_not("mint_seq")], aggregates
    )
    last_id = F.col("supply") - 1
    ids_by_kind = {
        "retract": F.when(
            existed_before, last_id - F.col("n_mints") - F.col("n_later_before")
        ),
        "add": last_id - F.col("n_later"),
    }
    changelog = counted.withColumns(ids_by_kind).unpivot(
        ["change_date", "mint_seq", "contract", "owner", "token_uri"],
        list(ids_by_kind),
        "change_kind",
        "token_id",
    )
    return changelog.dropna(subset="token_id")
