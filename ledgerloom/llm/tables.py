"""Schemas and reader for the corpus tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id STRING, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns and cast them to the types in its schema."""
    schema = StructType.fromDDL(CORPUS_SCHEMAS[name])
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def label_criteria() -> dict[str, Column]:
    """Return the predicates on ``labels`` that a training document must satisfy."""
    return {"quality": F.col("quality") == 1, "civility": F.col("toxic") == 0}
