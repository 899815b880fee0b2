"""Point-in-time replay of what each run would have been served from the archive at its start.

Joining runs directly to their feeds would produce runs x records rows for a high-volume account.
A run only needs its first pages, its latest records and a count of the rest, so a feed of n versions
is bucketed by block into about sqrt(n) *cells*. Each run is joined to the cell statistics, gets its
visible row count per cell from an event timeline, and reads only the cells that cannot be pruned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, union_batches
from ledgerloom.operators.artifacts import serialize_snapshots
from ledgerloom.operators.grouped import (
    lookup,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.operators.ranking import SNAPSHOT_SIZE, newest, pagination_limit
from ledgerloom.operators.records import RECORD_KEY, with_record_key
from ledgerloom.operators.sieves import MembershipFilter
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.workspace import spooled

_CHUNK_KEY = (*ACCOUNT_FEED_KEY, "chunk")
_CELL_KEY = (*_CHUNK_KEY, "time_digits")
_SORT_COLUMNS = ("seq", "block_number", "epoch_s")
_DISPLAY_COLUMNS = ("tx_hash", "from_address", "to_address", "value_wei")


class ReplayResult(NamedTuple):
    """The output of ``replay_runs``.

    Attributes:
        counts: Per run, the row counts ``n_known``, ``n_served`` and ``n_snapshot``, the number of
            latest visible rows that were not served (``n_missed``), and the snapshot's ``data_cid``.
        snapshots: Each run's latest served records, numbered by ``position``.
    """

    counts: DataFrame
    snapshots: DataFrame


def with_validity(rows: DataFrame) -> DataFrame:
    """Add ``superseded_at``, the next fetch time of each typed row's record; null if there is none.

    Each row then carries its own validity interval, so a block range can be read in isolation even
    if a later version moved to another block. Most records are fetched only once, and their rows
    bypass the shuffle.
    """
    keyed = with_record_key(rows)
    key_hash = F.xxhash64(*RECORD_KEY)
    refetch_filter = MembershipFilter(
        keyed.groupBy(key_hash).count().where("count > 1").drop("count")
    )
    latest_first = [F.bitwise_not(F.unix_micros("fetched_at")), F.bitwise_not("seq")]
    aggregates = {"superseded_at": running_min("fetched_at")}
    refetched = spooled(refetch_filter.caught(keyed, key_hash))
    versioned = with_running_aggregates(refetched, RECORD_KEY, latest_first, aggregates)
    return union_batches(refetch_filter.passed(keyed, key_hash), versioned).drop(
        "unhashed_seq"
    )


def replay_runs(
    versions: DataFrame, runs: DataFrame, n: int = SNAPSHOT_SIZE
) -> ReplayResult:
    """Replay the runs that have a valid account against the output of ``with_validity``.

    A row is *visible* to a run (counted in ``n_known``) if it is in the run's feed and block range
    and was current when the run started. Visible rows are *served* in the run's block order up to
    its pagination limit, and the latest ``n`` served rows form its snapshot.
    """
    requests = filter_valid_addresses(runs, "account").select(
        "run_id",
        *ACCOUNT_FEED_KEY,
        "start_block",
        "end_block",
        "started_at",
        F.col("sort_order").eqNullSafe("desc").alias("is_descending"),
        pagination_limit().alias("cap"),
    )
    cell_rows = _assign_cells(versions)
    run_cells = spooled(
        _flag_required_cells(
            _with_known_counts(_join_runs_to_cells(requests, cell_rows), cell_rows), n
        )
    )

    was_current = F.expr(
        "fetched_at <= started_at AND (superseded_at <= started_at) IS NOT TRUE"
    )
    in_range = F.col("block_number").between(F.col("start_block"), F.col("end_block"))
    visible = lookup(run_cells.where("is_needed"), cell_rows, _CELL_KEY, "inner").where(
        was_current & in_range
    )
    visible = spooled(visible.select("run_id", "is_descending", "cap", *_SORT_COLUMNS))
    order = [_run_sort_key("block_number"), _run_sort_key("seq")]
    numbered = with_running_aggregates(
        visible, ["run_id"], order, {"place": running_sum(F.lit(1))}
    )
    is_served = F.col("place") < F.col("cap")

    snapshots = newest(numbered.where(is_served), ["run_id"], n).select(
        "run_id", "position", "seq"
    )
    record_details = versions.select(*_SORT_COLUMNS, *_DISPLAY_COLUMNS)
    snapshots = spooled(lookup(snapshots, record_details, ["seq"], "inner"))
    partial_counts = union_batches(
        requests.select("run_id", "cap"),
        run_cells.where(~F.col("is_needed")).select("run_id", "n_known"),
        visible.select("run_id", F.lit(1).alias("n_known")),
        newest(numbered, ["run_id"], n).select(
            "run_id", (~is_served).alias("is_missed")
        ),
    )
    return ReplayResult(_summarize_run_counts(partial_counts, snapshots), snapshots)


def _run_sort_key(col_name: str) -> Column:
    return F.when(F.col("is_descending"), F.bitwise_not(col_name)).otherwise(
        F.col(col_name)
    )


def _assign_cells(versions: DataFrame) -> DataFrame:
    """Assign each version to a cell by block order and timestamp magnitude.

    Mixing magnitudes, such as 0 or epoch milliseconds, would widen a cell's min/max time range.
    """
    projected = spooled(
        versions.select(
            *ACCOUNT_FEED_KEY, *_SORT_COLUMNS, "fetched_at", "superseded_at"
        )
    )
    aggregates = {"place": running_sum(F.lit(1))}
    numbered = with_running_aggregates(
        projected, ACCOUNT_FEED_KEY, ["block_number", "seq"], aggregates
    )
    time_digits = F.length(F.col("epoch_s").cast("string"))
    cell_cols = {"chunk": F.floor(F.sqrt("place")), "time_digits": time_digits}
    return spooled(numbered.withColumns(cell_cols).drop("place"))


def _join_runs_to_cells(requests: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """Join each run to the stats of cells that overlap its block range and had rows by its start."""
    cell_stats = cell_rows.groupBy(*_CELL_KEY).agg(
        F.min("block_number").alias("low"),
        F.max("block_number").alias("high"),
        F.min("epoch_s").alias("oldest"),
        F.max("epoch_s").alias("newest"),
        F.min("fetched_at").alias("first_fetch"),
    )
    last_chunks = cell_rows.groupBy(*ACCOUNT_FEED_KEY).agg(
        F.max("chunk").alias("last_chunk")
    )
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), "last_chunk"))
    run_chunks = lookup(requests, last_chunks, ACCOUNT_FEED_KEY, "inner").withColumn(
        "chunk", chunk
    )
    return (
        lookup(run_chunks, cell_stats, _CHUNK_KEY, "inner")
        .where("low <= end_block AND high >= start_block AND first_fetch <= started_at")
        .withColumn("is_inside", F.expr("low >= start_block AND high <= end_block"))
        .drop("last_chunk", "low", "high", "first_fetch")
    )


def _with_known_counts(run_cells: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """Add ``n_known``: the visible row count for cells fully inside the run's range, otherwise 0."""

    def build_deltas(time_col: str, delta: int) -> DataFrame:
        return cell_rows.select(
            *_CELL_KEY, F.col(time_col).alias("started_at"), F.lit(delta).alias("step")
        )

    timeline = union_batches(
        run_cells,
        build_deltas("fetched_at", 1),
        build_deltas("superseded_at", -1).dropna(),
    )
    n_current = F.sum("step").over(Window.partitionBy(*_CELL_KEY).orderBy("started_at"))
    counted = timeline.withColumn(
        "n_known", F.when(F.col("is_inside"), n_current).otherwise(0)
    )
    return counted.where(F.isnotnull("run_id")).drop("step")


def _flag_required_cells(run_cells: DataFrame, n: int) -> DataFrame:
    """Set ``is_needed`` on cells that cross a range boundary or may hold served or latest rows."""
    run_window = Window.partitionBy("run_id")
    preceding = run_window.orderBy(_run_sort_key("chunk")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    may_be_served = F.coalesce(F.sum("n_known").over(preceding), F.lit(0)) < F.col(
        "cap"
    )
    cumulative_count = F.sum("n_known").over(run_window.orderBy(F.desc("oldest")))
    cutoff_time = F.max(F.when(F.col("n_as_new") >= n, F.col("oldest"))).over(
        run_window
    )
    may_be_latest = ~(F.col("newest") < cutoff_time).eqNullSafe(True)
    is_needed = ~F.col("is_inside") | may_be_served | may_be_latest
    flagged = run_cells.withColumn("n_as_new", cumulative_count).withColumn(
        "is_needed", is_needed
    )
    return flagged.drop("n_as_new", "oldest", "newest", "is_inside")


def _summarize_run_counts(partial_counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    n_known = F.coalesce(F.sum("n_known"), F.lit(0))
    totals = partial_counts.groupBy("run_id").agg(
        n_known.alias("n_known"),
        F.least(n_known, F.max("cap")).alias("n_served"),
        F.count_if("is_missed").alias("n_missed"),
    )
    return totals.join(
        serialize_snapshots(snapshots, ["run_id"]), "run_id", "left"
    ).select(
        "run_id",
        "n_known",
        "n_served",
        F.coalesce("n_rows", F.lit(0)).alias("n_snapshot"),
        "n_missed",
        F.col("cid").alias("data_cid"),
    )
