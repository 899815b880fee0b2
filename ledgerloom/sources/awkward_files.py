"""Fallback reader for files that are not read with Spark's text reader.

The text reader skips empty files and names starting with '_' or '.', infers compression from the
file extension regardless of content, and lists every file on the driver. To avoid this, tasks list
and stream all files through pyarrow. On file systems that only Hadoop can access, the text reader
handles regular files, and Spark reads each remaining file whole, as raw bytes. Hidden *directories*
(uncommitted output) and checksum files (file system metadata) are always excluded.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    iter_blocks,
    map_partition_rows,
)
from ledgerloom.session import (
    get_file_split_bytes,
    get_shuffle_partitions,
    temporary_settings,
)
from ledgerloom.sources import filesystem
from ledgerloom.sources.filesystem import Entry
from ledgerloom.workspace import new_spool_path, spooled

_FILE_LIST_SCHEMA = "path STRING, written_at TIMESTAMP, size BIGINT"
# File extensions that Spark's readers use to select a compression codec.
_COMPRESSED_NAME_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_COPY_IN_PROGRESS_SUFFIX = "._COPYING_"
_SPLIT_BYTES = 2**23
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_tree(
    spark: SparkSession, path: str, file_format: str, **options: object
) -> DataFrame:
    """Load ``path`` recursively, using two listing tasks per core instead of one per directory."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    with temporary_settings(spark, {_LISTING_TASKS_SETTING: str(n_tasks)}):
        return spark.read.load(path, file_format, recursiveFileLookup=True, **options)


def needs_fallback_reader() -> Column:
    """Match files to exclude from a text scan. A BOM-only file would produce no rows."""
    has_codec_suffix = F.col("_metadata.file_name").rlike(_COMPRESSED_NAME_PATTERN)
    return has_codec_suffix | (F.col("_metadata.file_size") == len(BOM_UTF8))


def file_metadata_columns() -> list[Column]:
    """Return the ``file_id``, ``path``, ``written_at`` and ``size`` columns for a file scan."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return [
        F.xxhash64(path).alias("file_id"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("_metadata.file_size").alias("size"),
    ]


class FallbackFiles:
    """Files at or below a path that need the fallback reader, or all files if ``tasks_can_open``.

    ``files`` lists them, with the columns from ``file_metadata_columns``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        roots = filesystem.glob_paths(spark, path)
        self.tasks_can_open = bool(roots) and _is_reachable(roots[0])
        if self.tasks_can_open:
            folders = spark.createDataFrame(pa.table({"path": roots}))
            folders = map_partition_rows(
                folders, _list_top_folders, "path STRING, descend BOOLEAN"
            )
            repartitioned = folders.repartition(get_shuffle_partitions(spark), "path")
            listing = map_partition_rows(
                repartitioned, _walk_in_task, _FILE_LIST_SCHEMA
            )
            listing = listing.withColumn(
                "written_at", F.date_trunc("millisecond", "written_at")
            )
        else:
            list_dir = partial(filesystem.entries, spark)
            rows = [
                file
                for root in roots
                for file in _walk(root, list_dir, _needs_fallback)
            ]
            listing = spark.createDataFrame(rows, _FILE_LIST_SCHEMA).coalesce(1)
        self.files = spooled(listing.select(F.xxhash64("path").alias("file_id"), "*"))

    def blocks(self) -> DataFrame:
        """Read the raw bytes of the files as blocks, without decompressing them."""
        if self.tasks_can_open:
            split_bytes = min(_SPLIT_BYTES, get_file_split_bytes(self.spark))
            last_offset = F.greatest(F.col("size") - 1, F.lit(0))
            end = F.col("split") + split_bytes
            offsets = F.sequence(F.lit(0), last_offset, F.lit(split_bytes))
            splits = self.files.withColumn("split", F.explode(offsets))
            ranges = splits.repartition(
                get_shuffle_partitions(self.spark), "file_id", "split"
            )
            ranges = ranges.select(
                "file_id", "path", "split", F.when(end < F.col("size"), end)
            )
            return map_partition_rows(ranges, _stream_splits, BLOCK_SCHEMA)
        return map_partition_rows(self._whole(), _split_into_blocks, BLOCK_SCHEMA)

    def _whole(self) -> DataFrame:
        """Read each file as one row. Spark skips hidden files, so read renamed copies of those."""
        spark = self.spark
        staging_dir = new_spool_path(self.spark)
        visible_files = scan_tree(spark, self.path, "binaryFile").where(
            needs_fallback_reader()
        )
        contents = visible_files.select(file_metadata_columns()[0], "content")
        contents = contents.union(
            self.files.where("size = 0").select("file_id", F.lit(b""))
        )
        is_hidden = F.col("path").rlike(r"/(\.[^/]*|_[^/=]*)\z") & (F.col("size") > 0)
        if not (hidden_files := self.files.where(is_hidden).collect()):
            return contents
        for file in hidden_files:
            filesystem.copy_files(spark, [file.path], f"{staging_dir}/{file.file_id}")
        file_id = F.col("_metadata.file_name").cast("bigint")
        return contents.union(
            scan_tree(spark, staging_dir, "binaryFile").select(file_id, "content")
        )


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _needs_fallback(file: Entry) -> bool:
    has_codec_suffix = bool(re.search(_COMPRESSED_NAME_PATTERN, file.name))
    return _is_hidden(file.name) or has_codec_suffix or file.size in (0, len(BOM_UTF8))


def _is_input(file: Entry) -> bool:
    """Exclude files that Hadoop is still copying, for consistency with Spark's readers."""
    return not file.name.endswith(_COPY_IN_PROGRESS_SUFFIX) or _needs_fallback(file)


def _walk(
    path: str,
    list_dir: Callable[[str], list[Entry]],
    file_filter: Callable[[Entry], bool],
    recursive: bool = True,
) -> Iterator[tuple]:
    entries = list_dir(path)
    checksum_names = {f".{entry.name}.crc" for entry in entries}
    for entry in entries:
        if entry.is_folder:
            if recursive and not _is_hidden(entry.name):
                yield from _walk(entry.path, list_dir, file_filter)
        elif entry.name not in checksum_names and file_filter(entry):
            yield entry.path, entry.written_at, entry.size


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@")))


def _is_reachable(path: str) -> bool:
    try:
        arrow_fs, fs_path = _resolve_filesystem(path)
        return arrow_fs.get_file_info(fs_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _list_entries(path: str) -> list[Entry]:
    """List entries like ``filesystem.entries``, but through pyarrow so it can run in a task."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    if (path_info := arrow_fs.get_file_info(fs_path)).is_file:
        return [Entry(path, False, path_info.size, path_info.mtime)]
    return [
        Entry(f"{path}/{info.base_name}", not info.is_file, info.size, info.mtime)
        for info in arrow_fs.get_file_info(fs.FileSelector(fs_path))
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    ]


def _list_top_folders(roots: Iterable[tuple[str]]) -> Iterator[tuple[str, bool]]:
    for (root,) in roots:
        yield root, False
        folders = (
            e for e in _list_entries(root) if e.is_folder and not _is_hidden(e.name)
        )
        yield from ((folder.path, True) for folder in folders)


def _walk_in_task(folders: Iterable[tuple[str, bool]]) -> Iterator[tuple]:
    for path, recursive in folders:
        yield from _walk(path, _list_entries, _is_input, recursive)


def _stream_splits(
    splits: Iterable[tuple[int, str, int, int | None]],
) -> Iterator[tuple]:
    """Stream each split as blocks. The end offset is None for the last split of a file."""
    for file_id, path, start, end in splits:
        arrow_fs, fs_path = _resolve_filesystem(path)
        with arrow_fs.open_input_file(fs_path) as file:
            stop, step = (
                file.size() if end is None else _skip_escapes(file, end)
            ), 32 * BLOCK_BYTES
            offsets = range(_skip_escapes(file, start), stop, step)
            blocks = iter_blocks(
                file.read_at(min(step, stop - pos), pos) for pos in offsets
            )
            yield from ((file_id, start, *block) for block in enumerate(blocks))


def _skip_escapes(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that does not follow a backslash."""
    while 0 < offset < file.size():
        lookahead = file.read_at(BLOCK_BYTES, offset - 1)
        if not lookahead.startswith(b"\\"):
            break
        offset += len(lookahead) - len(lookahead.lstrip(b"\\"))
    return min(offset, file.size())


def _split_into_blocks(files: Iterable[tuple[int, bytes]]) -> Iterator[tuple]:
    for file_id, content in files:
        yield from ((file_id, 0, *block) for block in enumerate(iter_blocks([content])))
