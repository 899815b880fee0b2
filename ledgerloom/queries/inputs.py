"""Key columns and input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.activity import typed
from ledgerloom.sources.tables import read_table

ACCOUNT_COLUMNS = ("chain_id", "account")
FEED_COLUMNS = (*ACCOUNT_COLUMNS, "feed")


def read_typed_activity(spark: SparkSession, folder: str) -> DataFrame:
    return typed(read_table(spark, folder, "activity"))
