"""Helpers to parallelize expensive per-row work, such as parsing, and avoid recomputing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.filesystem import count_input_files, get_max_input_bytes

_BYTES_PER_CORE = 64 * 2**20


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression, but
    Spark never pushes a filter below the generator whose output it references.
    """
    return F.explode(F.array(expr))


def where_once(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` by ``condition``, evaluating the expensive columns it uses only once."""
    return rows.withColumn("_keep", once(condition)).where("_keep").drop("_keep")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition text-heavy rows across all cores if they come from a few small files.

    Text compresses so well that one Parquet row group, read by a single task, can take minutes to
    parse. A table with enough files or bytes to keep the cores busy is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or not 0 < count_input_files(rows) < cores:
        return rows
    return (
        rows.repartition(cores)
        if get_max_input_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )
