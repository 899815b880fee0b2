"""Track each send in keyed streaming state until it is matched to a receipt or times out.

Only *ticks* advance the watermark. A tick is a heartbeat timestamp before which all input is
assumed to have arrived. Submission and poll timestamps never advance it, so clock skew in those
cannot time out other sends, and Spark never drops their rows as late data.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions.times import MICROS_PER_SECOND
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.send_events import EVENT_SCHEMA
from ledgerloom.operators.sends import ReceiptTimeouts
from ledgerloom.session import register_helpers_by_value

ON_TIME = "on_time"
LATE = "late"
ANSWERED = "answered"
TIMED_OUT = "timed_out"

_WAITS_PER_SLOT = 16
# State is keyed by bucket, so this value must not change for a job with existing state.
_BUCKETS = 1024
_PLACE = ("tx_hash", "slot")
_ANSWER = ("poll_id", "latency_us")
_NEWS_SCHEMA = f"{EVENT_SCHEMA}, news STRING, poll_id BIGINT, latency_us BIGINT"
_STATE_SCHEMA = """
    tx_hash ARRAY<STRING>, slot ARRAY<BIGINT>, is_send ARRAY<BOOLEAN>, at_us ARRAY<BIGINT>,
    id ARRAY<BIGINT>, until_us ARRAY<BIGINT>, outcome ARRAY<STRING>
"""


class _Event(NamedTuple):
    """A send or receipt event. The field order sorts receipts by timestamp, then by poll ID."""

    is_send: bool
    at_us: int
    id: int
    until_us: int
    outcome: str


def track_send_status(
    events: DataFrame, ticks: DataFrame, timeouts: ReceiptTimeouts
) -> DataFrame:
    """Return a stream of status updates for send events, with the status in the ``news`` column.

    Every event is emitted as ``ON_TIME`` or ``LATE``. A send is emitted again when it is
    ``ANSWERED``, with ``poll_id`` and ``latency_us``, or has ``TIMED_OUT``. An answered send stays
    in state in case an earlier receipt arrives. Once the watermark passes the matched receipt,
    both are evicted. Only late events can miss a match, so the caller must reconcile those.

    Events are matched by hash and time slot, which reduces skew from frequently resent hashes. A
    receipt is also copied to the previous slot if it could match a send there. Each state key
    costs milliseconds in Python while an event costs microseconds, so match keys are hashed into
    buckets. A bucket's timeout is the earliest deadline of its events.
    """
    timeout_us = max(timeouts.longest, 1) * MICROS_PER_SECOND
    slot_us = _WAITS_PER_SLOT * timeout_us
    timestamps = (
        F.col("at_us"),
        F.col("at_us") - F.when(F.col("is_send"), 0).otherwise(timeout_us),
    )
    slots = F.array_distinct(
        F.array(*(ts - F.pmod(ts, F.lit(slot_us)) for ts in timestamps))
    )
    slotted = events.select(
        "tx_hash", *_Event._fields, F.posexplode(slots).alias("copy", "slot")
    )
    # Isolate null timestamps in their own bucket, as pandas would cast the whole column to float.
    bucket = F.when(F.isnotnull("slot"), F.pmod(F.xxhash64(*_PLACE), F.lit(_BUCKETS)))

    register_helpers_by_value()
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    updates = (
        union_batches(slotted.withColumn("bucket", bucket), ticks)
        .withWatermark("complete_until", "0 seconds")
        .where(F.isnull("complete_until"))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state, _NEWS_SCHEMA, _STATE_SCHEMA, "append", timeout_conf
        )
    )
    is_answered = F.col("news") == ANSWERED
    return updates.withColumns(
        {name: F.when(is_answered, F.col(name)) for name in _ANSWER}
    )


def _update_bucket_state(
    _: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge any new events into a bucket's state, emit status updates and set the next timeout."""
    watermark_us = state.getCurrentWatermarkMs() * 1000
    existing = defaultdict(set)
    incoming = defaultdict(list)
    for tx_hash, slot, *event in zip(*state.get, strict=True) if state.exists else ():
        existing[tx_hash, slot].add(_Event(*event))
    for frame in () if state.hasTimedOut else frames:
        hashes = frame["tx_hash"].to_numpy(object, na_value=None)
        other_cols = (
            frame[name].tolist() for name in ("slot", "copy", *_Event._fields)
        )
        for tx_hash, slot, is_copy, *event in zip(hashes, *other_cols, strict=True):
            incoming[tx_hash, slot].append((_Event(*event), is_copy))

    updates, state_rows, deadlines = [], [], []
    for key in existing.keys() | incoming.keys():
        key_updates, retained = _resolve_send_events(
            existing[key], incoming[key], watermark_us
        )
        updates += [(key[0], *row) for row in key_updates]
        state_rows += [(*key, *event) for event in retained]
        deadlines += [event.until_us for event in retained]
    if state_rows:
        state.update(tuple(map(list, zip(*state_rows, strict=True))))
        state.setTimeoutTimestamp(max(min(deadlines) // 1000, 1))
    else:
        state.remove()
    if updates:
        yield pd.DataFrame(
            updates, columns=["tx_hash", *_Event._fields, "news", *_ANSWER]
        )


def _resolve_send_events(
    existing: set[_Event], incoming: Iterable[tuple[_Event, int]], watermark_us: int
) -> tuple[list[tuple], list[_Event]]:
    """Return the status updates and the events to retain in state for one hash and time slot."""
    events, updates = existing.copy(), []
    for event, is_copy in incoming:
        if not is_copy and event not in events:
            updates.append(
                (*event, LATE if event.at_us < watermark_us else ON_TIME, 0, 0)
            )
        events.add(event)

    receipts = sorted(event for event in events if not event.is_send)
    for send in events.difference(receipts):
        index = bisect_left(receipts, send.at_us, key=lambda receipt: receipt.at_us)
        if (
            index < len(receipts)
            and (receipt := receipts[index]).at_us <= send.until_us
        ):
            if not {send, receipt} <= existing:
                match_fields = (ANSWERED, receipt.id, receipt.at_us - send.at_us)
                updates.append((*send._replace(outcome=receipt.outcome), *match_fields))
            events.remove(send)
            events.add(send._replace(until_us=receipt.at_us))
        elif send.until_us < watermark_us:
            updates.append((*send, TIMED_OUT, 0, 0))
    return updates, [event for event in events if event.until_us >= watermark_us]
