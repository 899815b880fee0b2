"""Readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
