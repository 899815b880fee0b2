"""Represent files as DataFrames of small byte *blocks*, so no file has to fit in a row or a task.

Each block has a ``file_id`` and is ordered within that file by ``split``, then ``block_no``.
A block boundary can fall anywhere except between a backslash and the byte it escapes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.session import register_helpers_by_value

BLOCK_BYTES = 2**15
BLOCK_ORDER = ("split", "block_no")
BLOCK_KEY = ("file_id", *BLOCK_ORDER)
BLOCK_SCHEMA = "file_id BIGINT, split BIGINT, block_no BIGINT, content BINARY"

_ROWS_PER_BATCH = 128


class FileBlocks(NamedTuple):
    """Files (one row per ``file_id``) and their blocks (at least one per file)."""

    files: DataFrame
    blocks: DataFrame


def iter_blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a byte stream into blocks. Empty input yields one empty block."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > BLOCK_BYTES:
            n_backslashes = BLOCK_BYTES - len(buffer[:BLOCK_BYTES].rstrip(b"\\"))
            end = BLOCK_BYTES - n_backslashes % 2
            yield bytes(buffer[:end])
            del buffer[:end]
    yield bytes(buffer)


def map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, emitting small batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    register_helpers_by_value()
    return df.mapInArrow(process_partition, schema)
