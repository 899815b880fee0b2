"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage the cluster is configured for.
"""

from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain, count, filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 2**20


class Entry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    size: int
    written_at: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[Entry]:
    """List a directory's entries, or return a single entry if ``path`` is a file."""

    def to_entry(status) -> Entry:
        written_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        return Entry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            written_at,
        )

    fs, hadoop_path = _resolve(spark, path)
    return [to_entry(status) for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def copy_files(
    spark: SparkSession, paths: Sequence[str], target_path: str, unpack: bool = False
) -> None:
    """Stream files in order into a single new file, without writing a checksum file.

    If ``unpack`` is set, files with a compression extension are decompressed during the copy.
    """
    hadoop, (fs, target) = spark._jvm.org.apache.hadoop, _resolve(spark, target_path)
    if fs.getUri().getScheme() == "file":
        fs = hadoop.fs.FileSystem.getLocal(fs.getConf()).getRawFileSystem()
    codecs = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    with closing(fs.create(target, False)) as out_stream:
        for source_fs, source in (_resolve(spark, path) for path in paths):
            codec, raw_stream = unpack and codecs.getCodec(source), source_fs.open(
                source
            )
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as in_stream:
                hadoop.io.IOUtils.copyBytes(in_stream, out_stream, _COPY_BUFFER_BYTES)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files without copying data."""
    fs, target = _resolve(spark, path)
    is_remote = fs.getUri().getScheme() != "file"
    return is_remote and fs.hasPathCapability(target, _CONCAT_CAPABILITY)


def concatenate_files(
    spark: SparkSession, part_paths: Sequence[str], target_path: str
) -> None:
    """Concatenate files into one. Use only on files created by the current run.

    Native concatenation (see ``can_concatenate``) removes the source files. On other file systems,
    they are copied and decompressed.
    """
    fs, target = _resolve(spark, target_path)
    if not (part_paths and can_concatenate(spark, target_path)):
        copy_files(spark, part_paths, target_path, unpack=True)
        return
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    parts = spark.sparkContext._gateway.new_array(path_class, len(part_paths))
    for index, path in enumerate(part_paths):
        parts[index] = path_class(path)
    fs.createNewFile(target)
    fs.concat(target, parts)


def move(spark: SparkSession, path: str, target_path: str) -> None:
    """Move a file or directory, if it exists, within the same file system.

    Never overwrites: if the target already exists, a numeric suffix is appended to the new path.
    """
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, target_path)
    if fs.exists(source):
        fs.mkdirs(target.getParent())
        candidates = chain(
            [target], (target.suffix(f".{number}") for number in count(2))
        )
        if not fs.rename(source, next(filterfalse(fs.exists, candidates))):
            raise OSError(f"{path} cannot be moved to {target_path}.")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path recursively. Use only on paths the caller created in the current run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching every file name from the JVM."""
    return len(df._jdf.inputFiles())


def _tables(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def get_max_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest table that ``df`` reads."""
    return max(int(str(table.stats().sizeInBytes())) for table in _tables(df))


def check_no_path_overlap(spark: SparkSession, output: str, pattern: str) -> None:
    """Raise ValueError if ``output`` equals, contains or is under a path matching ``pattern``."""
    _check_no_root_overlap(spark, output, glob_paths(spark, pattern))


def _check_no_root_overlap(
    spark: SparkSession, output: str, roots: Sequence[str]
) -> None:
    target = f"{qualify_path(spark, output)}/"
    if any(
        f"{root}/".startswith(target) or target.startswith(f"{root}/") for root in roots
    ):
        raise ValueError(
            f"The output path {output} holds input of its job, or lies in it."
        )


def check_no_source_overlap(output: str, source: DataFrame) -> None:
    """Raise ValueError if ``output`` equals, contains or is under a path that ``source`` reads.

    An overlap would make the next run read the output as input. Stored tables are exempt because
    they are read per commit, which lets chained jobs share an output directory.
    """
    relations = (
        leaf.relation()
        for leaf in _tables(source)
        if leaf.nodeName() == "LogicalRelation"
    )
    for relation in (
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    ):
        roots = relation.location().rootPaths().mkString("\n").splitlines()
        _check_no_root_overlap(
            source.sparkSession,
            output,
            [root for root in roots if "/commit=" not in root],
        )
