"""Readers for export directories on a file system.

``path`` may be a file, directory, directory tree or glob. Files in the same directory belong to
one run. The run id is parsed from directory names like ``run_id=17`` and otherwise defaults to a
hash of the directory path. All files are included regardless of size or name, and a missing path
is an error. If ``path`` is a single file, it is flagged ``is_asked_for`` and selected regardless
of its name. Gzip, bzip2 and xz files are detected by content, not extension, and decompressed.

``path`` may also be the JSON Lines output of ingest or convert, where each line has its run id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.blocks import FileBlocks
from ledgerloom.operators.cutting import split_into_items
from ledgerloom.operators.export_files import select_export_files
from ledgerloom.operators.file_records import FileRecords, read_records
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.ranking import collect_ordered
from ledgerloom.operators.unpacking import unpacked
from ledgerloom.sources.file_blocks import list_files, read_blocks
from ledgerloom.sources.filesystem import (
    is_file,
    check_no_path_overlap,
    check_no_source_overlap,
)
from ledgerloom.sources.stored import StoredTable
from ledgerloom.workspace import spooled

RECORDS_PER_FILE = 1000

_RUN_FOLDER_PATTERN = r"/run_id=(-?[0-9]{1,19})\z"
_FILE_COLUMNS = ("file_id", "run_id", "file_name", "written_at", "is_asked_for")


def list_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, like the ``export_files`` table but without the content."""
    if StoredTable.exists(spark, path):
        return _read_stored_run_lines(spark, path).drop("line_no", "line").distinct()
    return _with_file_metadata(list_files(spark, path), path).select(*_FILE_COLUMNS)


def read_export_blocks(spark: SparkSession, path: str) -> FileBlocks:
    """Return file metadata, including ``compression`` and ``damage``, and decompressed blocks."""
    files, blocks = unpacked(read_blocks(spark, path))
    return FileBlocks(_with_file_metadata(files, path), blocks)


def read_export_records(spark: SparkSession, path: str) -> FileRecords:
    """Return the files selected from each directory and the records of the readable ones."""
    files, blocks = read_export_blocks(spark, path)
    return read_records(FileBlocks(spooled(select_export_files(files)), blocks))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``line``, with its ``line_no``. An empty file yields one empty line."""
    if StoredTable.exists(spark, path):
        return _read_stored_run_lines(spark, path)
    return _read_file_lines(spark, path).drop("is_closed")


def read_export_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's byte-exact ``content`` as chunks of whole lines, ordered by ``piece``."""
    if StoredTable.exists(spark, path):
        return _concat_lines(
            _read_stored_run_lines(spark, path).withColumn("is_closed", F.lit(True))
        )
    return spooled(_concat_lines(_read_file_lines(spark, path)), wide=True)


def as_file_list(source: DataFrame | str) -> DataFrame:
    """List the export files at a path, or return a DataFrame unchanged."""
    return (
        list_export_files(SparkSession.active(), source)
        if isinstance(source, str)
        else source
    )


def list_input(source: DataFrame | str, output: str) -> DataFrame:
    """Return ``as_file_list(source)`` after checking that ``output`` does not overlap the input."""
    files = as_file_list(source)
    check_no_source_overlap(output, files)
    is_plain_path = isinstance(source, str) and "/commit=" not in source
    if is_plain_path and not StoredTable.exists(files.sparkSession, source):
        check_no_path_overlap(files.sparkSession, output, source)
    return files


def as_export_chunks(source: DataFrame | str) -> DataFrame:
    """Read the files at a path as content chunks, or return a DataFrame unchanged."""
    return (
        read_export_chunks(SparkSession.active(), source)
        if isinstance(source, str)
        else source
    )


def as_files_or_lines(source: DataFrame | str) -> DataFrame:
    """Read the files at a path as lines, or return a DataFrame unchanged."""
    return (
        read_export_lines(SparkSession.active(), source)
        if isinstance(source, str)
        else source
    )


def as_selected_files(source: DataFrame | str) -> DataFrame:
    """Select export files from a DataFrame or path as input for ``parse_files``.

    Files read from a path are returned as one row per record, so no file has to fit in a single
    row. Each record keeps its file's format, and ``records_before`` gives its offset in the file.
    """
    if not isinstance(source, str):
        return select_export_files(source)
    spark = SparkSession.active()
    if StoredTable.exists(spark, source):
        lines = _read_stored_run_lines(spark, source).withColumnRenamed(
            "line", "content"
        )
        record_offset = (F.col("line_no") - 1) % RECORDS_PER_FILE
        return lines.withColumn("records_before", record_offset).drop("line_no")
    files, records = read_export_records(spark, source)
    record = F.coalesce("record", F.lit(""))
    file_format = F.col("file_format")
    content = (
        F.when(file_format == "lines", record)
        .when(file_format == "document", F.concat(F.lit("["), record, F.lit("]")))
        .otherwise(file_format)
    )
    df = lookup(records, files, ["file_id"], "inner")
    df = df.unionByName(files.where("n_records = 0"), allowMissingColumns=True)
    record_offset = (F.col("record_no") - 1).alias("records_before")
    return df.select(*_FILE_COLUMNS, content.alias("content"), record_offset)


def _read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    files, blocks = read_export_blocks(spark, path)
    is_line = F.col("is_closed") | (F.col("text") != "") | (F.col("item_no") == 1)
    lines = split_into_items(blocks).where(is_line).drop("is_element")
    lines = lines.withColumnsRenamed({"item_no": "line_no", "text": "line"})
    return lookup(lines, files.select(*_FILE_COLUMNS), ["file_id"], "inner")


def _chunk_index(line_no_col: str) -> Column:
    return F.floor((F.col(line_no_col) - 1) / RECORDS_PER_FILE)


def _concat_lines(lines: DataFrame) -> DataFrame:
    line_with_eol = F.concat_ws("", "line", F.when(F.col("is_closed"), "\n"))
    file_cols = lines.drop("line_no", "line", "is_closed").columns
    chunks = lines.groupBy(*file_cols, _chunk_index("line_no").alias("piece"))
    return chunks.agg(
        F.array_join(collect_ordered(line_with_eol, "line_no"), "").alias("content")
    )


def _read_stored_run_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each run's lines as virtual files of bounded size, with ``position`` as ``line_no``."""
    records = StoredTable.open(spark, path).read()
    return records.select(
        F.xxhash64("run_id", _chunk_index("position")).alias("file_id"),
        "run_id",
        F.format_string("part-%09d.jsonl", _chunk_index("position")).alias("file_name"),
        F.current_timestamp().alias("written_at"),
        F.col("position").alias("line_no"),
        F.col("record").alias("line"),
    )


def _with_file_metadata(files: DataFrame, path: str) -> DataFrame:
    parent_dir = F.regexp_extract("path", r"\A[^/]*/*(/.*)/", 1)
    parsed_run_id = F.regexp_extract(parent_dir, _RUN_FOLDER_PATTERN, 1).try_cast(
        "bigint"
    )
    return files.withColumns(
        {
            "run_id": F.coalesce(parsed_run_id, F.xxhash64(parent_dir)),
            "file_name": F.substring_index("path", "/", -1),
            "is_asked_for": F.lit(is_file(files.sparkSession, path)),
        }
    )
