"""Line-by-line export parsing, so that a malformed line never affects other lines.

A *record* is a line that is exactly one standard JSON object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.text import (
    is_nonblank,
    line_count,
    newline_count,
    split_lines,
)
from ledgerloom.operators.costly import once, spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.schemas import get_record_keys
from ledgerloom.workspace import checkpoint_eagerly

RECORD_ORDER = ("file_name", "line_no", "file_id")
PREVIEW_LINES = 5


def is_part_file() -> Column:
    return F.col("file_name").startswith("part-")


def is_jsonl_file() -> Column:
    return F.col("file_name").endswith(".jsonl")


def is_record() -> Column:
    return F.col("is_record")


def select_files_with_fallback(
    files: DataFrame, is_preferred: Column, is_fallback: Column
) -> DataFrame:
    """Select each folder's preferred files or, if it has none, its fallback files.

    Only fallback files depend on the rest of their folder, so only their content is joined.
    """
    if "is_asked_for" in files.columns:
        is_preferred = is_preferred | F.col("is_asked_for")
    preferred = files.where(is_preferred)
    fallback = files.where(~is_preferred & is_fallback)
    return preferred.unionByName(
        lookup(fallback, preferred.select("run_id").distinct(), ["run_id"], "anti")
    )


def select_data_files(files: DataFrame) -> DataFrame:
    """Select each run's 'part-' files, falling back to its '.jsonl' files.

    Files read from a path are already decompressed, so they may have a compression extension.
    """
    is_from_path = "is_asked_for" in files.columns
    is_compressed = F.lit(is_from_path) & F.col("file_name").rlike(
        r"\.jsonl\.(gz|bz2|xz)\z"
    )
    return select_files_with_fallback(
        files, is_part_file(), is_jsonl_file() | is_compressed
    )


def read_lines(
    files: DataFrame, fields: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return each non-blank line as ``line_no``, ``line``, ``is_record`` and ``line_status``.

    The status is 'record', 'not_object' or 'malformed'. Each of ``fields``, given as raw activity
    column names, is extracted as a string column. With ``strict``, an invalid line fails the job.
    ``files`` may already be split into numbered lines.
    """
    line, record = F.col("line"), F.col("_record")
    parsed = strict_json.parse_object(line, get_record_keys(*fields))
    if strict:
        error_message = F.format_string(
            "Line %d of %s in run %d is not a JSON object.",
            "line_no",
            "file_name",
            "run_id",
        )
        parsed = F.coalesce(parsed, F.raise_error(error_message))
    status = (
        F.when(record.isNotNull(), "record")
        .when(strict_json.is_json(line), "not_object")
        .otherwise("malformed")
    )
    return (
        (files if "line" in files.columns else explode_lines(files))
        .where(is_nonblank(line))
        .withColumn("_record", once(parsed))
        .withColumns({"is_record": record.isNotNull(), "line_status": status})
        .withColumns({name: strict_json.as_text(record[name]) for name in fields})
        .drop("_record")
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Split file content on line feeds into rows with ``line_no`` and ``line``."""
    exploded = F.posexplode(split_lines(F.col("content"))).alias("line_no", "line")
    lines = spread(files).select("*", exploded).drop("content")
    return lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid records, with their source locations."""
    return lines.where(~is_record()).select(
        "run_id", "file_id", "file_name", "line_no", "line_status", "line"
    )


def _number_lines(lines: Column) -> Column:
    return F.transform(
        lines,
        lambda text, index: F.struct((index + 1).alias("line_no"), text.alias("text")),
    )


def count_lines(files: DataFrame) -> DataFrame:
    """Return each file's line, newline, non-blank and record counts, and its first invalid line."""
    content = F.col("content")
    nonblank = F.filter(
        _number_lines(split_lines(content)), lambda line: is_nonblank(line["text"])
    )
    bad_line_nos = F.filter(
        "nonblank", lambda line: ~strict_json.is_json_object(line["text"])
    )["line_no"]
    n_nonblank = F.array_size("nonblank").cast("bigint")
    return (
        spread(files)
        .withColumn("nonblank", nonblank)
        .withColumn("bad", bad_line_nos)
        .select(
            "file_id",
            "run_id",
            line_count(content).alias("n_lines"),
            newline_count(content).alias("n_newlines"),
            n_nonblank.alias("n_nonblank"),
            (n_nonblank - F.array_size("bad")).alias("n_records"),
            F.get("bad", 0).cast("bigint").alias("first_bad_line"),
        )
    )


def build_previews(files: DataFrame, n: int = PREVIEW_LINES) -> DataFrame:
    """Return each file's line count and the records among its first ``n`` lines."""
    content = F.col("content")
    head = _number_lines(F.slice(F.split(content, "\n", n + 1), 1, n))
    preview_records = F.filter(
        head, lambda line: strict_json.is_json_object(line["text"])
    )
    previews = spread(files).withColumn("shown", preview_records)
    return previews.select(
        "file_id",
        "run_id",
        line_count(content).alias("total_lines"),
        F.array_size("shown").cast("bigint").alias("n_shown"),
        F.array_join(F.col("shown.line_no").cast("array<string>"), ",").alias(
            "shown_lines"
        ),
        F.array_join("shown.text", "\n").alias("preview"),
    )


def field_types(files: DataFrame) -> DataFrame:
    """Profile top-level record fields by JSON type, with frequency and first and last write times."""

    def describe_field(member: Column) -> Column:
        json_type = strict_json.type_name(member["value"])
        return F.struct(
            member["name"].alias("field_name"), json_type.alias("json_type")
        )

    # Each record also emits a null sentinel field, whose count gives the total number of records.
    fields = F.array_distinct(
        F.transform(strict_json.parse_members(F.col("line")), describe_field)
    )
    profile = checkpoint_eagerly(
        spread(files)
        .select(
            "run_id",
            "written_at",
            F.explode(split_lines(F.col("content"))).alias("line"),
        )
        .where(is_nonblank(F.col("line")))
        .select("run_id", "written_at", F.inline(F.array_append(fields, F.lit(None))))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    is_total = F.col("field_name").isNull()
    total_records = profile.where(is_total).select("n_records").scalar()
    return profile.where(~is_total).withColumn(
        "record_share", F.col("n_records") / total_records
    )
