"""Approximate aggregation, machine learning and graph queries over the activity archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.models import segments
from ledgerloom.models.failure_risk import FailureModel, prepare_model_input
from ledgerloom.models.gas_forecast import forecast_week
from ledgerloom.operators import network, sketches
from ledgerloom.operators.ledger import extract_payments, extract_priced_transactions
from ledgerloom.operators.similarity import find_similar_pairs
from ledgerloom.plans.archive import count_active_addresses
from ledgerloom.queries.inputs import read_typed_activity
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import checkpoint_eagerly, new_temp_path

LEARN_UNTIL = datetime(2025, 2, 15, tzinfo=UTC)


def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active address counts per chain by day, month and overall from daily sketches."""
    raw_df = read_table(spark, folder, "activity")
    return count_active_addresses(raw_df, new_temp_path(spark, "sketches"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles per chain and feed."""
    quantiles = sketches.estimate_amount_quantiles(read_typed_activity(spark, folder))
    return quantiles.select("chain_id", "feed", "percentile", "n_payments", "value_eth")


def frequent_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses with at least 1% of a chain's occurrences, such as exchanges and routers."""
    return sketches.find_heavy_hitters(read_typed_activity(spark, folder))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group addresses into connected components of the payment graph."""
    return network.find_connected_components(
        extract_payments(read_typed_activity(spark, folder))
    )


def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find when ether from each chain's most active account could first reach each address."""
    activity_df = read_typed_activity(spark, folder)
    return network.fund_trails(
        extract_payments(activity_df), network.find_most_active_accounts(activity_df)
    )


def address_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of each address in its chain's payment graph."""
    return network.compute_pagerank(
        extract_payments(read_typed_activity(spark, folder))
    )


def similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs that may share an operator (address Jaccard similarity >= 0.5)."""
    return find_similar_pairs(read_typed_activity(spark, folder))


def predict_failed_transactions(
    spark: SparkSession, folder: str, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Train a failure model on transactions before ``learn_until``, save it and score the rest."""
    transactions = checkpoint_eagerly(
        prepare_model_input(read_typed_activity(spark, folder))
    )
    is_training = F.col("ts") < F.lit(learn_until)
    model = FailureModel.fit(transactions.where(is_training))
    model.save(new_temp_path(spark, "failure-model"))
    predictions = model.score(transactions.where(~is_training))
    return predictions.select("seq", "failure_probability", "did_fail")


def forecast_gas_price(
    spark: SparkSession, folder: str, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Forecast each chain's hourly gas price for the week after ``learn_until``."""
    return forecast_week(
        extract_priced_transactions(read_typed_activity(spark, folder)), learn_until
    )


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four behavioural segments by feed mix and send frequency."""
    return segments.with_segment(
        segments.compute_account_features(read_typed_activity(spark, folder))
    )
