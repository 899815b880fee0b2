"""Hourly gas price forecasts for scheduling deployments and mints.

Log price is modelled as a per-chain baseline plus hour-of-day and day-of-week effects. A single
pass aggregates the history to a median per hour of the week, which is robust to spikes. The model
is then fitted on 168 rows per chain.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import SECONDS_PER_HOUR

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Pseudo-count of zero-effect transactions, used to shrink each seasonal effect toward zero.
_SHRINKAGE = 2.0
# Prices are bucketed in steps of 1%, so each median is computed over at most 3500 buckets.
_PRICE_RESOLUTION = 0.01


def forecast_week(gas_prices: DataFrame, start: datetime) -> DataFrame:
    """Forecast each chain's typical price for the 168 hours from ``start``, using earlier data."""
    start_s = F.unix_seconds(F.lit(start))
    hour = F.pmod(
        F.floor((F.col("epoch_s") - start_s) / SECONDS_PER_HOUR), HOURS_PER_WEEK
    )
    price_bucket = F.rint(F.log("gas_price") / _PRICE_RESOLUTION)
    log_price = F.percentile("step", 0.5, F.col("count")) * _PRICE_RESOLUTION
    hourly_medians = (
        gas_prices.where((F.col("ts") < F.lit(start)) & (F.col("gas_price") > 0))
        .groupBy("chain_id", hour.alias("hour"), price_bucket.alias("step"))
        .count()
        .groupBy("chain_id", "hour")
        .agg(
            F.struct(F.sum("count").alias("n"), log_price.alias("log_price")).alias(
                "seen"
            )
        )
        .groupBy("chain_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("hour", "seen"))).alias("seen"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumn("seen", F.try_element_at("seen", F.col("hour").cast("bigint")))
        .select("chain_id", "hour", "seen.*")
    )
    hour, fit = F.col("hour"), F.col("fit")
    return (
        hourly_medians.withColumn("fit", F.lit(0.0))
        .withColumn("fit", _mean_residual(0.0))
        .withColumn("fit", fit + _mean_residual(_SHRINKAGE, hour % HOURS_PER_DAY))
        .withColumn(
            "fit", fit + _mean_residual(_SHRINKAGE, F.floor(hour / HOURS_PER_DAY))
        )
        .select(
            "chain_id",
            F.timestamp_seconds(start_s + hour * SECONDS_PER_HOUR).alias("hour_start"),
            F.sum("n").over(Window.partitionBy("chain_id")).alias("n_train"),
            F.exp(fit).alias("forecast_wei"),
        )
    )


def _mean_residual(shrinkage: float, *partition_cols: Column) -> Column:
    window = Window.partitionBy("chain_id", *partition_cols)
    residual_sum = F.sum(F.col("n") * (F.col("log_price") - F.col("fit"))).over(window)
    return F.coalesce(residual_sum / (F.sum("n").over(window) + shrinkage), F.lit(0.0))
