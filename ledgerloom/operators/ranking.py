"""Snapshots, largest transfers, chart series and pagination for typed activity records.

``by`` lists the grouping columns; if it is empty, all rows are ranked as a single group.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import wei_to_ether, format_ether, sort_key
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY
from ledgerloom.operators.grouped import (
    SortOrder,
    running_sum,
    top_n,
    with_running_aggregates,
)

SNAPSHOT_SIZE = 200
CHART_BARS = 10
LABEL_DECIMALS = 4
PAGE_SIZE = 100
MAX_PAGES = 100


def pagination_limit() -> Column:
    """Return a run's record limit, ``page_size * max_pages``, or 0 unless both are positive."""
    page_size = F.col("page_size").cast("bigint")
    max_pages = F.col("max_pages")
    return F.when((page_size > 0) & (max_pages > 0), page_size * max_pages).otherwise(0)


def newest(
    records: DataFrame,
    by: Sequence[str] = ACCOUNT_FEED_KEY,
    n: int = SNAPSHOT_SIZE,
    ties: SortOrder = ("seq",),
) -> DataFrame:
    """Return each group's snapshot: its latest ``n`` records, numbered by ``position``."""
    return top_n(records, by, [F.desc("epoch_s"), *ties], n, "position")


def largest(
    records: DataFrame,
    by: Sequence[str] = ACCOUNT_FEED_KEY,
    k: int = CHART_BARS,
    ties: SortOrder | None = None,
) -> DataFrame:
    """Return the top ``k`` records of each group by exact amount, numbered by ``rank``.

    Ties go to the newer record unless ``ties`` specifies another order.
    """
    ties = [F.desc("epoch_s"), "seq"] if ties is None else ties
    keyed = records.withColumn("_size", sort_key(F.col("value_wei")))
    return top_n(keyed, by, [F.desc("_size"), *ties], k).drop("_size")


def chart_series(
    records: DataFrame,
    by: Sequence[str] = ACCOUNT_FEED_KEY,
    k: int = CHART_BARS,
    ties: SortOrder | None = None,
) -> DataFrame:
    """Return each group's bar chart data: the ``largest`` records with axis and value labels."""
    return largest(records, by, k, ties).withColumns(
        {
            "label": F.concat(F.lit("#"), F.col("rank").cast("string")),
            "value_label": format_ether(F.col("value_wei"), LABEL_DECIMALS),
        }
    )


def compute_top_k_stats(
    records: DataFrame, by: Sequence[str] = ACCOUNT_FEED_KEY, k: int = CHART_BARS
) -> DataFrame:
    """Compute each group's row count and the maximum and minimum of its top ``k`` amounts."""
    top_k = largest(records.select(*by, "value_wei"), by, k, ties=())
    counts = records.groupBy(*by).agg(F.count("*").alias("n_rows"))
    return (
        top_k.unionByName(counts, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.count("rank").alias("n_top"),
            F.min_by("value_wei", "rank").alias("max_wei"),
            F.max_by("value_wei", "rank").alias("min_top_wei"),
        )
        .withColumns(
            {
                "max_eth": wei_to_ether(F.col("max_wei")),
                "min_top_eth": wei_to_ether(F.col("min_top_wei")),
            }
        )
    )


def paginate(
    records: DataFrame,
    by: Sequence[str] = ACCOUNT_FEED_KEY,
    sort: str = "asc",
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Paginate each group in block order, as the API would, adding ``page_no`` and ``position``."""
    if sort not in ("asc", "desc"):
        raise ValueError(f"sort is 'asc' or 'desc', not {sort!r}")
    if page_size < 1:
        raise ValueError("A page holds at least one record.")
    order = [F.col("block_number"), F.col("seq")]
    if sort == "desc":
        order = [F.bitwise_not(column) for column in order]
    row_offset = F.col("_before")
    position = row_offset % page_size
    page_no = F.call_function("div", row_offset, F.lit(page_size))
    row_limit = page_size * max_pages
    aggregates = {"_before": running_sum(F.lit(1))}
    return (
        with_running_aggregates(
            records, by, order, aggregates, needed_below={"_before": row_limit}
        )
        .where(row_offset < row_limit)
        .withColumns({"page_no": page_no + 1, "position": position + 1})
        .drop("_before")
    )


def diff_snapshots(
    records: DataFrame,
    published_at: datetime,
    by: Sequence[str] = ACCOUNT_FEED_KEY,
    n: int = SNAPSHOT_SIZE,
) -> DataFrame:
    """Compare each group's current snapshot with its snapshot as of ``published_at``.

    The new snapshot can only contain rows from the old one and the latest ``n`` rows fetched since,
    so one pass finds both sets and the comparison handles at most ``2 * n`` rows per group.
    """
    fetched_before_publish = F.col("fetched_at") < F.lit(published_at)
    rows = records.select(*by, "seq", "epoch_s", fetched_before_publish.alias("in_old"))
    candidates = newest(newest(rows, [*by, "in_old"], n), by, 2 * n)
    in_old = F.col("in_old")
    in_new = F.col("position") <= n
    counts = candidates.groupBy(*by).agg(
        F.count_if(in_new & ~in_old).alias("n_added"),
        F.count_if(in_old & ~in_new).alias("n_dropped"),
        F.count_if(in_old & in_new).alias("n_kept"),
    )
    change_kind = (
        F.when(F.col("n_dropped") + F.col("n_kept") == 0, "new")
        .when(F.col("n_added") == 0, "unchanged")
        .otherwise("changed")
    )
    return counts.withColumn("change_kind", change_kind)


def collect_ordered(value: Column, position_col: str = "position") -> Column:
    """Collect a group's values into an array ordered by position. Intended for top-n groups."""
    return F.sort_array(F.collect_list(F.struct(position_col, value.alias("value"))))[
        "value"
    ]
