"""Find block ranges that runs requested but that no scan has fetched since.

An account can have many runs with heavily overlapping ranges, so ranges are never compared
pairwise. Each is decomposed into a few aligned *cells* with power-of-two widths, as in a segment
tree. A block is then equi-joined to the single cell of each width that contains it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, union_batches
from ledgerloom.operators.grouped import lookup, running_max, with_running_aggregates
from ledgerloom.operators.scans import COMPLETE_OUTCOMES
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.workspace import checkpoint_eagerly

MAX_BLOCK_NUMBER = 2**63 - 1

_CELL_KEY = (*ACCOUNT_FEED_KEY, "bits", "cell")
_RANGE_KEY = (*ACCOUNT_FEED_KEY, "from_block")


def find_missed_ranges(scans: DataFrame, records: DataFrame) -> DataFrame:
    """Return the maximal contiguous ranges of missed blocks for each account feed.

    A block is missed if a run requested it and no run with the same or a later start time fetched
    it. ``scans`` holds runs with their ``outcome``, and ``records`` the typed records they kept.
    """
    runs = checkpoint_eagerly(_with_scan_progress(scans, records))
    segments = checkpoint_eagerly(_build_range_segments(runs))
    missed_segments = segments.where("is_missed")
    gaps = runs.where(F.isnotnull("gap")).select(
        *ACCOUNT_FEED_KEY, "run_id", "started_at", "gap.*"
    )
    segments_in_gap = _join_points_to_cells(
        missed_segments.where("is_change"), _split_ranges_into_cells(gaps)
    )
    gap_starts = gaps.withColumnRenamed("low", "block")
    segments_at_gap_start = lookup(
        gap_starts, missed_segments, [*ACCOUNT_FEED_KEY, "block"], "inner"
    )
    misses = union_batches(segments_in_gap, segments_at_gap_start).where(
        _is_after_fetch("started_at")
    )
    range_ends = segments.where(~F.col("is_missed") & F.isnotnull("from_block"))
    return (
        union_batches(
            misses,
            range_ends.select(*_RANGE_KEY, (F.col("block") - 1).alias("to_block")),
        )
        .groupBy(*_RANGE_KEY)
        .agg(
            F.coalesce(F.min("to_block"), F.lit(MAX_BLOCK_NUMBER)).alias("to_block"),
            F.count_distinct("run_id").alias("n_runs"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def _block_range(low: Column, high: Column) -> Column:
    return F.when(low <= high, F.struct(low.alias("low"), high.alias("high")))


def _is_after_fetch(time_col: str) -> Column:
    return F.isnotnull(time_col) & (
        F.isnull("fetched_at") | (F.col(time_col) > F.col("fetched_at"))
    )


def _with_scan_progress(scans: DataFrame, records: DataFrame) -> DataFrame:
    """Return each run's ``fetched`` block range and remaining ``gap``. Empty ranges are null.

    An incomplete scan may have fetched only part of its last block.
    """
    start = F.col("start_block")
    end = F.col("end_block")
    stop = F.col("stop_block")
    runs = filter_valid_addresses(scans, "account").where(start <= end)
    block = F.col("block_number")
    stop_blocks = (
        lookup(records, runs.select("run_id", start, end), ["run_id"], "inner")
        .where((block > 0) & block.between(start, end))
        .groupBy("run_id")
        .agg(F.max_by(block, "position").alias("stop_block"))
    )
    is_complete = F.col("outcome").isin(*COMPLETE_OUTCOMES)
    is_descending = F.col("sort_order") == "desc"
    above_stop = _block_range(F.try_add(stop, F.lit(1)), end)
    below_stop = _block_range(start, stop - 1)
    scanned = F.when(is_descending, above_stop).otherwise(below_stop)
    remaining = F.when(is_descending, _block_range(start, stop)).otherwise(
        _block_range(stop, end)
    )
    return runs.join(stop_blocks, "run_id", "left").select(
        *ACCOUNT_FEED_KEY,
        "run_id",
        "started_at",
        F.when(is_complete, _block_range(start, end))
        .otherwise(scanned)
        .alias("fetched"),
        F.when(~is_complete, F.coalesce(remaining, _block_range(start, end))).alias(
            "gap"
        ),
    )


def _build_range_segments(runs: DataFrame) -> DataFrame:
    """Return the segments between range boundaries, each with its first ``block`` and fetch state.

    ``from_block`` is the start of the most recent missed range, and ``is_change`` flags segments
    whose state differs from that of the previous segment.
    """
    max_timestamps = [F.max(name).alias(name) for name in ("fetched_at", "wanted_at")]
    ranges = union_batches(
        runs.select(
            *ACCOUNT_FEED_KEY, "fetched.*", F.col("started_at").alias("fetched_at")
        ),
        runs.select(*ACCOUNT_FEED_KEY, "gap.*", F.col("started_at").alias("wanted_at")),
    )
    ranges = (
        ranges.where(F.isnotnull("low"))
        .groupBy(*ACCOUNT_FEED_KEY, "low", "high")
        .agg(*max_timestamps)
    )
    boundary = F.explode(F.array_compact(F.array("low", F.try_add("high", F.lit(1)))))
    boundaries = ranges.select(*ACCOUNT_FEED_KEY, boundary.alias("block")).distinct()
    states = checkpoint_eagerly(
        union_batches(
            boundaries,
            _join_points_to_cells(
                boundaries,
                _split_ranges_into_cells(ranges)
                .groupBy(*_CELL_KEY)
                .agg(*max_timestamps),
            ),
        )
        .groupBy(*ACCOUNT_FEED_KEY, "block")
        .agg(*max_timestamps)
        .withColumn("is_missed", _is_after_fetch("wanted_at"))
    )

    state = F.struct("is_missed", "fetched_at")
    previous_state_agg = {
        "before": running_max(F.struct("block", state.alias("state")))
    }
    is_range_start = F.col("is_missed") & ~F.col("before.state.is_missed").eqNullSafe(
        True
    )
    flagged = (
        with_running_aggregates(states, ACCOUNT_FEED_KEY, ["block"], previous_state_agg)
        .withColumn("opens_at", F.when(is_range_start, F.col("block")))
        .withColumn("is_change", ~state.eqNullSafe(F.col("before.state")))
    )
    return (
        with_running_aggregates(
            flagged,
            ACCOUNT_FEED_KEY,
            ["block"],
            {"opened_at": running_max("opens_at")},
            states,
        )
        .withColumn("from_block", F.coalesce("opens_at", "opened_at"))
        .select(*_RANGE_KEY, "block", "is_missed", "is_change", "fetched_at")
    )


def _cell_index(block_col: str) -> Column:
    return F.call_function("shiftright", F.col(block_col), F.col("bits"))


def _split_ranges_into_cells(ranges: DataFrame) -> DataFrame:
    """Decompose each ``[low, high]`` range into disjoint cells, at most two of each width."""
    offset_mask = F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.col("bits"))
    )
    first = _cell_index("low") + (F.col("low").bitwiseAND(offset_mask) != 0).cast(
        "bigint"
    )
    last = _cell_index("high") - (
        F.col("high").bitwiseAND(offset_mask) != offset_mask
    ).cast("bigint")
    unpaired = F.array_compact(
        F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
    )
    widths = ranges.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(63))))
    return widths.withColumn("cell", F.explode(F.when(first <= last, unpaired))).drop(
        "low", "high"
    )


def _join_points_to_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each point to the cells that contain its ``block``."""
    widths = cells.select(*ACCOUNT_FEED_KEY, "bits").distinct()
    keyed_points = lookup(points, widths, ACCOUNT_FEED_KEY, "inner").withColumn(
        "cell", _cell_index("block")
    )
    return lookup(keyed_points, cells, _CELL_KEY, "inner").drop("bits", "cell")
