"""Predict the probability that a transaction fails from features known before it is sent.

Most failures are calls to a method that often reverts, or calls with a lower gas limit than is
typical for the method. The model therefore combines per-method gas baselines with a logistic
regression on hashed categorical features, which needs no vocabulary regardless of the number of
methods and recipients.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import lenient_long
from ledgerloom.operators.activity import TRANSACTIONS
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.ledger import transfers
from ledgerloom.workspace import checkpoint_eagerly

_SELECTOR_LENGTH = len("0x12345678")
_NUM_HASHED_FEATURES = 2**14
# Training stops when the relative loss improvement falls below this, with no iteration limit.
_TOLERANCE = 1e-5
_UNLIMITED = 2**31 - 1
# Gas headroom is bucketed in steps of about 10%, clamped to this many buckets in each direction.
_HEADROOM_BUCKETS = 10
_GAS_BASELINES_SCHEMA = "method STRING, usual_log_gas DOUBLE"
_CATEGORICAL_COLUMNS = (
    "chain",
    "recipient",
    "is_call",
    "method",
    "headroom",
    "call_size",
    "amount_size",
)


def prepare_model_input(records: DataFrame) -> DataFrame:
    """Build model input from typed transactions with valid timestamps.

    The ``did_fail`` label is null when the outcome is unknown.
    """
    error_flag = F.col("is_error")
    call_length = F.length("call_data")
    return (
        transfers(records, TRANSACTIONS)
        .where("is_dated")
        .select(
            "seq",
            "ts",
            F.when(error_flag.isin("0", "1"), error_flag == "1").alias("did_fail"),
            F.col("chain_id").alias("chain"),
            F.col("to_address").alias("recipient"),
            (call_length >= _SELECTOR_LENGTH).alias("is_call"),
            F.lower(F.substring("call_data", 1, _SELECTOR_LENGTH)).alias("method"),
            F.log(lenient_long(F.col("gas"))).alias("log_gas"),
            F.floor(F.log2(call_length)).alias("call_size"),
            F.length("value_wei").alias("amount_size"),
        )
    )


@dataclass(frozen=True)
class FailureModel:
    gas_norms: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, transactions: DataFrame) -> Self:
        """Train on the labeled transactions from ``prepare_model_input``."""
        labeled = transactions.where(F.isnotnull("did_fail"))
        gas_baselines = checkpoint_eagerly(
            labeled.groupBy("method").agg(F.avg("log_gas").alias("usual_log_gas"))
        )
        # Laplace smoothing: add one featureless row per class so that training works on any input.
        prior = (
            labeled.sparkSession.range(2)
            .coalesce(1)
            .select((F.col("id") == 1).alias("did_fail"))
        )
        train_df = _with_features(
            labeled.unionByName(prior, allowMissingColumns=True), gas_baselines
        )
        train_df = checkpoint_eagerly(
            train_df.select("features", F.col("did_fail").cast("int"))
        )
        estimator = LogisticRegression(
            labelCol="did_fail",
            maxIter=_UNLIMITED,
            tol=_TOLERANCE,
            regParam=2 / train_df.count(),
            standardization=False,
        )
        return cls(gas_baselines, estimator.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        gas_baselines = spark.read.schema(_GAS_BASELINES_SCHEMA).parquet(
            f"{path}/gas_norms"
        )
        return cls(gas_baselines, LogisticRegressionModel.load(f"{path}/classifier"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.gas_norms.write.parquet(f"{path}/gas_norms")
        self.classifier.save(f"{path}/classifier")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to prepared transactions. Null features are ignored."""
        scored = self.classifier.transform(_with_features(transactions, self.gas_norms))
        probability = vector_to_array(F.col("probability"))[1].alias(
            "failure_probability"
        )
        return scored.select(*transactions.columns, probability)


def _with_features(transactions: DataFrame, gas_baselines: DataFrame) -> DataFrame:
    bucket = F.floor((F.col("log_gas") - F.col("usual_log_gas")) * 10)
    bucket_limit = F.sign(bucket) * _HEADROOM_BUCKETS
    headroom = F.when(F.abs(bucket) > _HEADROOM_BUCKETS, bucket_limit).otherwise(bucket)
    enriched = lookup(transactions, gas_baselines, ["method"])
    enriched = enriched.withColumn("headroom", F.when(F.col("is_call"), headroom))
    string_columns = {
        f"{name}_text": F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(string_columns),
        outputCol="features",
    )
    return hasher.transform(enriched.withColumns(string_columns))
