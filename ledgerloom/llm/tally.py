"""Find duplicate hashes across a large corpus.

Shuffling one row per hash would move several times the size of the text. Instead, documents are
hash-partitioned into shards of a few megabytes, and the hash space is range-partitioned into as
many buckets. Each shard pre-aggregates its hashes and sends one serialized row to each bucket. The
bucket merges these rows and responds to each shard with that shard's repeated hashes. Even a hot
hash found in a third of all documents costs one entry per shard, and no positions are shuffled.

If every shard wrote to every bucket, the row count would grow quadratically with corpus size, so
fan-out is capped at ``_FAN_OUT``. Larger corpora use tree aggregation: each additional hop covers
more shards and a narrower hash range, and responses are routed back along the same path.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_group_pairs, map_groups, strings

_SHARD_BYTES = 4 * 2**20
_SHARDS_PER_CORE = 3
_FAN_OUT = 512
_SIZE_BYTES = 4
# At every hop, ``shard`` is the child node (closer to the documents) and ``bucket`` is the parent.
_PARCELS = "shard BIGINT, bucket BIGINT, entries BINARY"


class Tally(NamedTuple):
    """Hash keys, each with its occurrence count and minimum associated value."""

    keys: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Tally":
        return cls(keys, np.ones(len(keys), np.int64), values.astype(np.int64))

    def take(self, indices: np.ndarray | slice) -> "Tally":
        return Tally(*(column[indices] for column in self))

    def summed(self) -> "Tally":
        """Aggregate to one entry per key, sorted by ascending key."""
        ordered = self.take(_argsort_keys(self.keys))
        totals = ordered.take(_run_starts(ordered.keys))
        duplicate_indices = np.flatnonzero(ordered.keys[1:] == ordered.keys[:-1])
        group_indices = duplicate_indices - np.arange(len(duplicate_indices))
        np.add.at(totals.counts, group_indices, ordered.counts[duplicate_indices + 1])
        np.minimum.at(
            totals.firsts, group_indices, ordered.firsts[duplicate_indices + 1]
        )
        return totals

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, "Tally"]:
        """Return the indices of the ``keys`` found in this aggregated tally, and their entries."""
        if not len(self.keys):
            return np.zeros(0, np.int64), self
        entry_indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(entry_indices >= 0)
        return matched, self.take(entry_indices[matched])


class Shards:
    """Rows hash-partitioned into shards of bounded size. All passes of a query share one shuffle."""

    def __init__(self, df: DataFrame, by: Column, n_bytes: int):
        cores = df.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(n_bytes / _SHARD_BYTES), _SHARDS_PER_CORE * cores)
        self.rows = df.withColumn("shard", F.pmod(F.xxhash64(by), F.lit(self.count)))

    @property
    def coarse_mask(self) -> int:
        """Mask keeping about 32 hash bits beyond the bucket prefix, enough for candidate matches."""
        return -1 << 8 * max(4 - round(math.log2(self.count) / 8), 0)

    def repeated(
        self,
        extract_entries: Callable[..., Tally],
        previous: DataFrame | None = None,
        matters: Callable[[Tally, Tally], np.ndarray] | None = None,
    ) -> DataFrame:
        """Return, for each shard, the corpus-wide tally of its hashes that occur more than once.

        ``extract_entries`` receives a shard's rows and its part of the ``previous`` result, if any.
        ``matters`` receives a shard's local and corpus-wide entries and selects which to send back.
        """
        tree = _Tree.over(self.count)

        def aggregate_shard(shard: pa.Table, *answers: pa.Table) -> Columns:
            entries = extract_entries(shard, *map(_merge_responses, answers))
            return tree.pass_on(entries, shard["shard"][0].as_py(), hop=0)

        def aggregate_bucket(bucket: pa.Table, hop: int) -> Columns:
            return tree.pass_on(
                _deserialize_entries(bucket)[0], bucket["bucket"][0].as_py(), hop
            )

        if previous is None:
            hops = [map_groups(self.rows, ["shard"], aggregate_shard, _PARCELS)]
        else:
            hops = [
                map_group_pairs(self.rows, previous, "shard", aggregate_shard, _PARCELS)
            ]
        for hop in range(1, tree.n_hops):
            hops.append(
                map_groups(
                    hops[-1], ["bucket"], partial(aggregate_bucket, hop=hop), _PARCELS
                )
            )

        respond = partial(_build_bucket_responses, matters=matters)
        answers = map_groups(hops.pop(), ["bucket"], respond, _PARCELS)
        while hops:
            from_above = answers.toDF("bucket", "sender", "entries")
            answers = map_group_pairs(
                hops.pop(), from_above, "bucket", respond, _PARCELS
            )
        return answers

    def map(
        self,
        func: Callable[[pa.Table, Tally], Columns],
        repeats: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its part of a ``repeated`` result."""

        def process_shard(shard: pa.Table, answers: pa.Table) -> Columns:
            return func(shard, _merge_responses(answers))

        return map_group_pairs(self.rows, repeats, "shard", process_shard, schema)


class _Tree(NamedTuple):
    """Routing for the tree aggregation.

    Each hop splits a hash range into ``width`` parts and combines ``width`` times as many shards.
    An address is the range index followed by the shard group index, in base ``width``.
    """

    width: int
    n_hops: int

    @classmethod
    def over(cls, n_shards: int) -> "_Tree":
        n_hops = max(math.ceil(math.log(n_shards, _FAN_OUT)), 1)
        width = round(n_shards ** (1 / n_hops))
        return cls(width + (width**n_hops < n_shards), n_hops)

    def pass_on(self, entries: Tally, sender: int, hop: int) -> Columns:
        entries = entries.summed()
        n_groups = self.width ** (self.n_hops - hop - 1)
        ranges = ((entries.keys >> 32) + 2**31) * self.width ** (hop + 1) >> 32
        group = sender // self.width % n_groups
        addresses, payloads = _serialize_entries(entries, ranges * n_groups + group)
        return {
            "shard": np.full(len(payloads), sender),
            "bucket": addresses,
            "entries": payloads,
        }


def _build_bucket_responses(
    bucket: pa.Table,
    from_above: pa.Table | None = None,
    *,
    matters: Callable[[Tally, Tally], np.ndarray] | None,
) -> Columns:
    entries, sizes = _deserialize_entries(bucket)
    totals = (
        entries.summed()
        if from_above is None
        else _merge_responses(from_above, "sender")
    )
    matched, repeats = totals.take(totals.counts > 1).find(entries.keys)
    if matters:
        selected = matters(entries.take(matched), repeats)
        matched = matched[selected]
        repeats = repeats.take(selected)
    addresses, payloads = _serialize_entries(
        repeats, np.repeat(bucket["shard"].to_numpy(), sizes)[matched]
    )
    sender = np.full(len(payloads), bucket["bucket"][0].as_py())
    return {"shard": addresses, "bucket": sender, "entries": payloads}


def _merge_responses(answers: pa.Table, sender: str = "bucket") -> Tally:
    return _deserialize_entries(answers.sort_by(sender))[0]


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, packing indices into the low bits of masked keys for a faster plain sort."""
    index_mask = (1 << len(keys).bit_length()) - 1
    if np.bitwise_or.reduce(keys) & index_mask:
        return np.argsort(keys)
    packed = keys | np.arange(len(keys))
    packed.sort()
    return packed & index_mask


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _serialize_entries(
    entries: Tally, addresses: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize each run of entries with the same address into one payload.

    Values are stored as byte planes: all first bytes, then all second bytes, and so on. All-zero
    planes, common with small counts and masked hashes, are omitted so that Spark does not sort or
    copy them. The payload header has one bitmap byte per column, marking which of its eight planes
    are present, followed by the entry count.
    """
    starts = _run_starts(addresses)
    columns = [np.ascontiguousarray(column, np.int64) for column in entries]
    is_used = (
        np.array([np.bitwise_or.reduce(column) for column in columns]).view(np.uint8)
        != 0
    )
    planes = np.empty((is_used.sum(), len(addresses)), np.uint8)
    for plane, index in zip(planes, np.flatnonzero(is_used), strict=True):
        plane[:] = columns[index // 8].view(np.uint8)[index % 8 :: 8]
    bitmap = np.packbits(is_used).tobytes()
    runs = np.split(planes, starts, axis=1)[1:]
    payloads = [
        bitmap + run.shape[1].to_bytes(_SIZE_BYTES) + run.tobytes() for run in runs
    ]
    return addresses[starts], payloads


def _deserialize_entries(messages: pa.Table) -> tuple[Tally, list[int]]:
    n_columns = len(Tally._fields)
    payloads = strings(messages["entries"])
    header_size = n_columns + _SIZE_BYTES
    sizes = [int.from_bytes(payload[n_columns:header_size]) for payload in payloads]
    bitmaps = np.frombuffer(
        b"".join(payload[:n_columns] for payload in payloads), np.uint8
    )
    has_plane = np.unpackbits(bitmaps).view(bool).reshape(-1, 8 * n_columns)
    used = np.flatnonzero(has_plane.any(axis=0))
    planes = np.zeros((len(used), sum(sizes)), np.uint8)
    offset = 0
    for payload, size, is_present in zip(
        payloads, sizes, has_plane[:, used], strict=True
    ):
        planes[is_present, offset : offset + size] = np.frombuffer(payload, np.uint8)[
            header_size:
        ].reshape(-1, size)
        offset += size
    columns = np.zeros((n_columns, offset), np.int64)
    for plane, index in zip(planes, used, strict=True):
        columns[index // 8].view(np.uint8)[index % 8 :: 8] = plane
    return Tally(*columns), sizes
