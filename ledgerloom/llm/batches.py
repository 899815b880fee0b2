"""Helpers for running vectorized code in Spark tasks on slices that fit in Python worker memory.

Vectorized code uses many times its input size in memory, and Arrow batches are off-heap in both
the JVM and Python. Using this module therefore lowers the Arrow batch size from 64 MB to 4 MB,
unless the session sets it explicitly. Callbacks return a mapping of column names to arrays or lists.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.costly import once
from ledgerloom.session import register_helpers_by_value

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_SLICE_BYTES = 2 * 2**20
_BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_slices(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch slice of ``rows`` and return the resulting rows."""
    build_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(compute(chunk))
            for batch in batches
            for chunk in _split_batch(batch)
        )

    return rows.mapInArrow(process_batches, schema)


def map_rows_to_struct(
    compute: Callable[[pa.RecordBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """Apply ``compute`` to ``inputs`` as an Arrow UDF that returns one struct per row.

    Select the returned column before accessing its fields.
    """
    build_batch = _make_batch_builder(schema)

    def process_rows(rows: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.RecordBatch.from_struct_array(rows))
        return pa.concat_arrays(
            [build_batch(compute(chunk)).to_struct_array() for chunk in chunks]
        )

    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    return once(F.arrow_udf(process_rows, schema)(input_struct))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller must ensure that each group fits in memory."""
    build_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(compute(group)))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_group_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    build_batch = _make_batch_builder(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(build_batch(compute(left_group, right_group)))

    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    register_helpers_by_value()
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [_as_array(columns[field.name], field.type) for field in arrow_schema]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def _as_array(
    values: Sequence | np.ndarray | pa.Array, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return contiguous(values).cast(data_type)
    return pa.array(values, data_type)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes <= _SLICE_BYTES or len(batch) == 1:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))


def contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    if not isinstance(values, pa.ChunkedArray):
        return values
    return values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()


def strings(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow array to a list via NumPy, several times faster than ``to_pylist``."""
    return contiguous(values).to_numpy(zero_copy_only=False).tolist()


class Ragged:
    """A ragged array of variable-length numeric rows, stored in a flat ``values`` array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        lists = contiguous(lists)
        return cls(
            lists.flatten().to_numpy(),
            lists.value_lengths().to_numpy().astype(np.int64),
        )

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]]) -> "Ragged":
        values = np.fromiter(chain.from_iterable(lists), np.int32)
        return cls(values, np.fromiter(map(len, lists), np.int64))

    @classmethod
    def from_strings(cls, texts: pa.StringArray) -> "Ragged":
        """Build a ragged array with one row of UTF-8 bytes per string."""
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")
        return cls(np.frombuffer(joined[0].as_buffer(), np.uint8), sizes)

    @classmethod
    def stacked(cls, *arrays: "Ragged") -> "Ragged":
        """Stack ragged arrays vertically, in the order given."""
        values, sizes = zip(
            *((array.values, array.sizes) for array in arrays), strict=True
        )
        return cls(np.concatenate(values), np.concatenate(sizes))

    @classmethod
    def from_rows(cls, values: np.ndarray, rows: np.ndarray, n_rows: int) -> "Ragged":
        """Build a ragged array from unordered ``values`` and their row indices in ``rows``."""
        return cls(
            values[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=n_rows)
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def only(self, row_mask: np.ndarray) -> "Ragged":
        """Filter rows by a boolean mask."""
        return Ragged(
            self.values[np.repeat(row_mask, self.sizes)], self.sizes[row_mask]
        )

    def totals(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def expanded(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``table`` it indexes, flattening within each row."""
        sizes = table.sizes[self.values]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        indices = np.repeat(table.offsets[self.values] - starts[:-1], sizes)
        indices += np.arange(len(indices))
        return Ragged(table.values[indices], np.diff(starts[self.offsets]))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.sizes).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_strings(self) -> pa.StringArray:
        """Convert each row of UTF-8 bytes to a string."""
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self), offsets, pa.py_buffer(self.values)
        )
