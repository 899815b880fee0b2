"""Read all files at a path as byte blocks, in parallel, regardless of file size or structure.

If tasks can access the file system directly, they list the files and read byte ranges. Otherwise,
Spark's text reader is used. It can split a file across tasks on any file system, given a frequent
delimiter. Newlines are unsuitable because a JSON array may be a single line. Every record ends
with a closing brace, so files are split on that delimiter and reassembled into blocks.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.blocks import (
    BLOCK_SCHEMA,
    FileBlocks,
    iter_blocks,
    map_partition_rows,
)
from ledgerloom.operators.cutting import MAX_RECORD_BYTES
from ledgerloom.sources.awkward_files import (
    FallbackFiles,
    needs_fallback_reader,
    scan_tree,
    file_metadata_columns,
)
from ledgerloom.workspace import spooled

_BRACE = b"}"
_SKIP_LONGER_PIECES = {
    "mapreduce.input.linerecordreader.line.maxlength": MAX_RECORD_BYTES
}


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files at or below a path with ``file_id``, ``path``, ``written_at`` and ``size``."""
    fallback = FallbackFiles(spark, path)
    return (
        fallback.files
        if fallback.tasks_can_open
        else _list_regular_files(spark, path).union(fallback.files)
    )


def read_blocks(spark: SparkSession, path: str) -> FileBlocks:
    """Return the ``list_files`` metadata and the exact bytes of each file.

    The text reader skips any span that exceeds the maximum record size without a closing brace.
    In that case, the file's ``damage`` is set to 'overlong'.
    """
    fallback = FallbackFiles(spark, path)
    if fallback.tasks_can_open:
        files = fallback.files.withColumn("damage", F.lit(None).cast("string"))
        return FileBlocks(files, spooled(fallback.blocks(), wide=True, dense=True))

    regular_files = _list_regular_files(spark, path)
    text_df = scan_tree(
        spark, path, "text", lineSep=_BRACE.decode(), **_SKIP_LONGER_PIECES
    )
    pieces = text_df.where(~needs_fallback_reader()).select(
        file_metadata_columns()[0],
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    blocks = map_partition_rows(pieces, _reassemble_blocks, BLOCK_SCHEMA).union(
        fallback.blocks()
    )
    blocks = spooled(blocks, wide=True, dense=True)

    # The reader strips any BOM and trailing delimiter. Infer which from the missing byte count.
    bytes_read = blocks.groupBy("file_id").agg(
        F.sum(F.length("content")).alias("n_read")
    )
    files = spooled(
        regular_files.union(fallback.files).join(bytes_read, "file_id", "left")
    )
    missing_bytes = F.col("size") - F.coalesce("n_read", F.lit(0))

    def restore_bytes(content: bytes, split: Column) -> DataFrame:
        was_stripped = missing_bytes.isin(len(content), len(BOM_UTF8 + _BRACE))
        return files.where(was_stripped).select(
            "file_id", split, F.lit(0), F.lit(content)
        )

    damage = F.when(missing_bytes > len(BOM_UTF8 + _BRACE), "overlong")
    return FileBlocks(
        files.withColumn("damage", damage).drop("n_read"),
        blocks.union(restore_bytes(BOM_UTF8, F.lit(-1))).union(
            restore_bytes(_BRACE, F.col("size"))
        ),
    )


def _list_regular_files(spark: SparkSession, path: str) -> DataFrame:
    visible_files = scan_tree(spark, path, "binaryFile")
    return visible_files.where(~needs_fallback_reader()).select(
        *file_metadata_columns()
    )


def _reassemble_blocks(pieces: Iterable[tuple[int, int, bytes]]) -> Iterator[tuple]:
    """Join pieces into blocks, restoring the delimiter before all but a file's first piece."""
    for (file_id, split), group in groupby(pieces, itemgetter(0, 1)):
        chunks = chain.from_iterable((_BRACE, piece) for _, _, piece in group)
        if split == 0:
            next(chunks)
        yield from (
            (file_id, split, *block) for block in enumerate(iter_blocks(chunks))
        )
