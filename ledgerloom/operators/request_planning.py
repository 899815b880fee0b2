"""Split a run's block range into requests that each fit its pagination limit (``cap``).

Requests are packed greedily, so each one's start depends on all previous requests. The only state a
range of blocks needs from them is the *load* (record count) that the open request carries in. A long
account feed is therefore partitioned into slices and planned in three steps:

1. Each slice computes its outgoing load for every possible incoming load.
2. These *carryovers*, each covering at most a cap's worth of blocks, are propagated across slices.
3. Given its incoming load, each slice finds its request boundaries by binary search.

A single-slice feed needs only the last step. Runs with identical requests share one plan.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.addresses import is_address
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY
from ledgerloom.operators.grouped import (
    lookup,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.operators.ranking import pagination_limit
from ledgerloom.operators.records import get_current_records
from ledgerloom.session import rows_per_slice, register_helpers_by_value
from ledgerloom.workspace import spooled

_REQUEST_KEY = (*ACCOUNT_FEED_KEY, "start_block", "end_block", "cap")
_SLICE_KEY = (*ACCOUNT_FEED_KEY, "slice")
_CARRYOVER_SCHEMA = """
    account STRING, chain_id BIGINT, feed STRING, slice BIGINT, cap BIGINT, plan_id BIGINT,
    total BIGINT, sums ARRAY<BIGINT>, handed_on ARRAY<BIGINT>
"""
_CARRIED_LOAD_SCHEMA = "plan_id BIGINT, slice BIGINT, brought BIGINT"


def with_unplannable_reason(runs: DataFrame) -> DataFrame:
    """Add the ``reason`` why a run cannot be planned; null if it can."""
    reason = (
        F.when(~is_address(F.col("account")).eqNullSafe(True), "invalid_account")
        .when(F.col("start_block") > F.col("end_block"), "backwards_range")
        .when(pagination_limit() == 0, "no_pages")
    )
    return runs.withColumn("reason", reason)


def plan_requests(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Plan each run's requests from typed ``records``, with ``request_no`` in ascending block order.

    The ``from_block`` to ``to_block`` intervals cover the run's range without gaps or overlaps.
    ``n_expected`` counts the current records in a request. It exceeds the cap only if a single
    block does, in which case that block gets its own request, flagged ``is_oversized``.
    """
    valid_runs = with_unplannable_reason(runs).where(F.isnull("reason"))
    valid_runs = valid_runs.withColumns(
        {"account": F.lower("account"), "cap": pagination_limit()}
    )
    plans = spooled(
        valid_runs.groupBy(*_REQUEST_KEY).agg(F.min("run_id").alias("plan_id"))
    )
    feeds = plans.select(*ACCOUNT_FEED_KEY).distinct()
    loads = _compute_block_loads(lookup(records, feeds, ACCOUNT_FEED_KEY, "semi"))
    plan_slices = _with_carried_load(_join_plans_to_slices(plans, loads), loads)

    request_ends = _apply_cogrouped(
        plan_slices,
        loads,
        _SLICE_KEY,
        _compute_request_ends,
        "plan_id BIGINT, to_block BIGINT, load BIGINT",
    )
    request_ends = request_ends.union(plans.select("plan_id", "end_block", F.lit(0)))
    request_ends = spooled(
        request_ends.groupBy("plan_id", "to_block").agg(
            F.max("load").alias("n_expected")
        )
    )
    aggregates = {
        "n_earlier": running_sum(F.lit(1)),
        "earlier_end": running_max("to_block"),
    }
    request_ends = with_running_aggregates(
        request_ends, ["plan_id"], ["to_block"], aggregates
    )
    return lookup(
        lookup(valid_runs, plans, _REQUEST_KEY, "inner"),
        request_ends,
        ["plan_id"],
        "inner",
    ).select(
        "run_id",
        (F.col("n_earlier") + 1).alias("request_no"),
        F.coalesce(F.col("earlier_end") + 1, "start_block").alias("from_block"),
        "to_block",
        "n_expected",
        (F.col("n_expected") > F.col("cap")).alias("is_oversized"),
    )


def _compute_block_loads(records: DataFrame) -> DataFrame:
    """Count the current records (``load``) per account feed and block, and assign a ``slice``."""
    current_records = get_current_records(records).where("block_number > 0")
    loads = spooled(
        current_records.groupBy(*ACCOUNT_FEED_KEY, "block_number").agg(
            F.count("*").alias("load")
        )
    )
    numbered = with_running_aggregates(
        loads, ACCOUNT_FEED_KEY, ["block_number"], {"place": running_sum(F.lit(1))}
    )
    slice_id = F.call_function(
        "div", "place", F.lit(rows_per_slice(records.sparkSession))
    )
    return spooled(numbered.withColumn("slice", slice_id).drop("place"))


def _join_plans_to_slices(plans: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each plan to the slices overlapping its range, adding its first and last slice."""
    bounds = (F.min("block_number").alias("low"), F.max("block_number").alias("high"))
    plan_window = Window.partitionBy("plan_id")
    return spooled(
        lookup(
            plans, loads.groupBy(*_SLICE_KEY).agg(*bounds), ACCOUNT_FEED_KEY, "inner"
        )
        .where("low <= end_block AND high >= start_block")
        .withColumn("first_slice", F.min("slice").over(plan_window))
        .withColumn("last_slice", F.max("slice").over(plan_window))
    )


def _with_carried_load(visits: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``brought``, the open request's incoming load, to each plan-slice pair in ``visits``."""
    non_final_slices = visits.where("slice < last_slice")
    if non_final_slices.isEmpty():
        return visits.withColumn("brought", F.lit(0))
    carryovers = _apply_cogrouped(
        non_final_slices, loads, _SLICE_KEY, _compute_carryovers, _CARRYOVER_SCHEMA
    )
    first_slices = non_final_slices.where("slice = first_slice")
    incoming_loads = _apply_cogrouped(
        first_slices,
        carryovers,
        (*ACCOUNT_FEED_KEY, "cap"),
        _propagate_carryovers,
        _CARRIED_LOAD_SCHEMA,
    )
    return visits.join(incoming_loads, ["plan_id", "slice"], "left").fillna(
        {"brought": 0}
    )


def _apply_cogrouped(
    visits: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict], pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``func`` to groups with rows in ``visits``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
        output_rows = func(left.to_pylist(), right) if len(left) else ()
        return pa.Table.from_pylist(list(output_rows), arrow_schema)

    register_helpers_by_value()
    return (
        visits.groupBy(*keys)
        .cogroup(other_df.groupBy(*keys))
        .applyInArrow(process_group, schema)
    )


class _Slice:
    """A slice's ascending ``blocks`` and prefix sums: ``sums[i]`` is the load before index ``i``."""

    def __init__(self, loads: pa.Table):
        loads = loads.sort_by("block_number")
        self.blocks = loads["block_number"].to_pylist()
        self.sums = list(accumulate(loads["load"].to_pylist(), initial=0))

    def requests(
        self, plan_slice: dict, incoming_load: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the last block and load of each request ending in this slice, then of the open one.

        An oversized block may be followed by an empty request that ends at the same block.
        """
        sums, cap = self.sums, plan_slice["cap"]
        stop = bisect_right(self.blocks, plan_slice["end_block"])
        start_offset = (
            sums[bisect_left(self.blocks, plan_slice["start_block"])] - incoming_load
        )
        while (index := _find_first_exceeding(sums, start_offset + cap)) < stop:
            yield self.blocks[index] - 1, sums[index] - start_offset
            start_offset = self._reopened(index, cap)
            if start_offset > sums[index]:
                yield self.blocks[index], start_offset - sums[index]
        yield plan_slice["end_block"], sums[stop] - start_offset

    def handover(self, cap: int) -> dict:
        """Compute the outgoing load (``handed_on``) for each block the first split can precede."""
        total = self.sums[-1]
        outgoing_loads = [0] * len(self.blocks)
        for index in reversed(range(len(self.blocks))):
            start_offset = self._reopened(index, cap)
            next_split = _find_first_exceeding(self.sums, start_offset + cap)
            outgoing_loads[index] = (
                outgoing_loads[next_split]
                if next_split < len(self.blocks)
                else total - start_offset
            )
        n = _find_first_exceeding(self.sums, cap) + 1
        return {
            "total": total,
            "sums": self.sums[: n + 1],
            "handed_on": outgoing_loads[:n],
        }

    def _reopened(self, index: int, cap: int) -> int:
        """Return the next request's start offset: before this block, or after it if oversized."""
        before, after = self.sums[index : index + 2]
        return after if after - before > cap else before


def _find_first_exceeding(prefix_sums: list[int], limit: int) -> int:
    """Return the index of the first block at which the cumulative load exceeds ``limit``."""
    return bisect_right(prefix_sums, limit) - 1


def _compute_carryovers(visits: list[dict], loads: pa.Table) -> Iterator[dict]:
    """Yield the outgoing ``total`` of each plan starting here, and a carryover per cap for others."""
    block_slice = _Slice(loads)
    for plan_slice in visits:
        if plan_slice["slice"] == plan_slice["first_slice"]:
            *_, (_, load) = block_slice.requests(plan_slice, 0)
            yield plan_slice | {"total": load}
    continuing_by_cap = {
        row["cap"]: row for row in visits if row["slice"] > row["first_slice"]
    }
    yield from (
        row | block_slice.handover(cap) | {"plan_id": None}
        for cap, row in continuing_by_cap.items()
    )


def _propagate_carryovers(starts: list[dict], handovers: pa.Table) -> Iterator[dict]:
    """Propagate loads across slices for all plans of one feed and cap.

    Carryovers are converted from Arrow one row at a time.
    """
    loads = {}
    for batch in handovers.sort_by("slice").to_batches(1):
        (carryover,) = batch.to_pylist()
        slice_id, total, outgoing_loads = (
            carryover["slice"],
            carryover["total"],
            carryover["handed_on"],
        )
        if carryover["plan_id"] is not None:
            updates = {carryover["plan_id"]: total}
        else:
            updates = {}
            for plan in (
                row
                for row in starts
                if row["first_slice"] < slice_id < row["last_slice"]
            ):
                load = loads[plan["plan_id"]]
                index = _find_first_exceeding(carryover["sums"], plan["cap"] - load)
                updates[plan["plan_id"]] = (
                    outgoing_loads[index]
                    if index < len(outgoing_loads)
                    else load + total
                )
        loads |= updates
        yield from (
            {"plan_id": plan_id, "slice": slice_id + 1, "brought": updates[plan_id]}
            for plan_id in updates
        )


def _compute_request_ends(visits: list[dict], loads: pa.Table) -> Iterator[dict]:
    block_slice = _Slice(loads)
    for plan_slice in visits:
        *closed_requests, open_request = block_slice.requests(
            plan_slice, plan_slice["brought"]
        )
        for to_block, load in closed_requests + [open_request] * (
            plan_slice["slice"] == plan_slice["last_slice"]
        ):
            if to_block >= plan_slice["start_block"]:
                yield {
                    "plan_id": plan_slice["plan_id"],
                    "to_block": to_block,
                    "load": load,
                }
