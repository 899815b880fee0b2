"""Reports for each watched account. An account is watched on a chain where it has activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import utc_date
from ledgerloom.operators.activity import ACCOUNT_KEY, explode_by_side, is_failed
from ledgerloom.operators.grouped import (
    lookup,
    running_sum,
    top_n,
    with_running_aggregates,
)
from ledgerloom.operators.ledger import extract_payments
from ledgerloom.operators.records import get_current_records
from ledgerloom.workspace import checkpoint_eagerly

TOP_COUNTERPARTIES = 10


def key_figures(records: DataFrame) -> DataFrame:
    """Summarize each account's current records and its total ether inflow and outflow."""
    is_sender = F.col("is_sender")
    counts = _count_account_records(get_current_records(records))
    flows = (
        _explode_payment_sides(records)
        .groupBy(*ACCOUNT_KEY)
        .agg(_total(~is_sender).alias("wei_in"), _total(is_sender).alias("wei_out"))
    )
    string_columns = {
        name: F.col(name).cast("string") for name in ("wei_in", "wei_out")
    }
    return (
        counts.join(flows, list(ACCOUNT_KEY), "left")
        .withColumns(string_columns)
        .fillna("0", list(string_columns))
    )


def _count_account_records(records: DataFrame) -> DataFrame:
    """Aggregate record counts, distinct counterparties and activity dates per account.

    Each record is exploded into one row for its day and counts, plus one per counterparty.
    Two distinct counts in a single aggregation would instead expand every row three times.
    """
    account = F.col("account")
    is_count_row = F.isnull("counterparty")
    counterparties = [
        F.when(F.col(side) != account, F.col(side))
        for side in ("from_address", "to_address")
    ]
    valid_ts = F.when(is_count_row & F.col("is_dated"), F.col("ts"))
    count_conditions = {
        "n_records": is_count_row,
        "n_out": is_count_row & (F.col("from_address") == account),
        "n_in": is_count_row & (F.col("to_address") == account),
        "n_failed": is_count_row & is_failed(),
    }
    return (
        records.select(
            "*",
            F.posexplode(F.array(F.lit(None), *counterparties)).alias(
                "n", "counterparty"
            ),
        )
        .where((F.col("n") == 0) | ~is_count_row)
        .groupBy(*ACCOUNT_KEY, "counterparty", utc_date(valid_ts).alias("day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count("counterparty").alias("n_counterparties"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("day").alias("active_days"),
        )
    )


def build_account_statements(records: DataFrame) -> DataFrame:
    """Number each account's payments chronologically, with signed amounts and a running total."""
    is_self_transfer = F.col("account") == F.col("counterparty")
    amount, delta = F.col("amount"), F.col("delta")
    signed_amount = (
        F.when(is_self_transfer, 0).when(F.col("is_sender"), -amount).otherwise(amount)
    )
    entries = checkpoint_eagerly(
        _filter_watched_accounts(_explode_payment_sides(records), records)
        .where(F.col("is_sender") | ~is_self_transfer)
        .select(*ACCOUNT_KEY, "seq", "epoch_s", signed_amount.alias("delta"))
    )
    aggregates = {"n_before": running_sum(F.lit(1)), "net_before": running_sum(delta)}
    return with_running_aggregates(
        entries, ACCOUNT_KEY, ["epoch_s", "seq"], aggregates
    ).select(
        *ACCOUNT_KEY,
        (F.col("n_before") + 1).alias("position"),
        "seq",
        "epoch_s",
        delta.cast("string").alias("delta_wei"),
        (F.col("net_before") + delta).cast("string").alias("net_wei"),
    )


def get_top_counterparties(
    records: DataFrame, k: int = TOP_COUNTERPARTIES
) -> DataFrame:
    """Return each account's top ``k`` counterparties by ether volume, with their volume share."""
    is_sender = F.col("is_sender")
    pairs = (
        _explode_payment_sides(records)
        .where(F.col("account") != F.col("counterparty"))
        .groupBy(*ACCOUNT_KEY, "counterparty")
        .agg(
            F.count("*").alias("n_payments"),
            _total(is_sender).cast("string").alias("sent_wei"),
            _total(~is_sender).cast("string").alias("received_wei"),
            F.sum("amount").alias("volume"),
        )
    )
    pairs = checkpoint_eagerly(_filter_watched_accounts(pairs, records))
    totals = pairs.groupBy(*ACCOUNT_KEY).agg(
        F.sum("volume").cast("double").alias("total")
    )
    return (
        top_n(pairs, ACCOUNT_KEY, [F.desc("volume"), "counterparty"], k)
        .join(totals, list(ACCOUNT_KEY))
        .withColumn("volume_share", F.col("volume").cast("double") / F.col("total"))
        .drop("volume", "total")
    )


def _explode_payment_sides(records: DataFrame) -> DataFrame:
    """Explode each payment into sender and receiver rows, regardless of its source account."""
    sides = explode_by_side(extract_payments(records).drop("account"))
    return sides.withColumnsRenamed(
        {"address": "account", "other_address": "counterparty"}
    )


def _filter_watched_accounts(df: DataFrame, records: DataFrame) -> DataFrame:
    return lookup(df, records.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "semi")


def _total(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("amount")).otherwise(0))
