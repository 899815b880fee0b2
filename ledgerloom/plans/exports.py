"""Jobs that load, summarize and backfill from export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.operators import export_audit, export_files
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.export_lines import (
    select_data_files,
    is_record,
    read_lines,
    rejected_lines,
)
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.summaries import summarise_exports
from ledgerloom.schemas import RECORD_KEYS, get_record_keys
from ledgerloom.sources.export_folders import (
    as_selected_files,
    as_file_list,
    as_files_or_lines,
)
from ledgerloom.sources.layout import JSON_LINES
from ledgerloom.sources.stored import replace_table
from ledgerloom.workspace import checkpoint_eagerly

ALL_FIELDS = tuple(RECORD_KEYS)


def load_lines(
    exports: DataFrame | str,
    output: str,
    fields: Sequence[str] = ALL_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Return every non-blank line of the data files, with its status and ``fields`` as strings.

    Lines that are not records go to ``rejected_lines``; with ``strict`` they fail the job.
    """
    lines = read_lines(select_data_files(as_files_or_lines(exports)), fields, strict)
    lines = checkpoint_eagerly(
        lines.withColumn("line", F.when(~is_record(), F.col("line")))
    )
    replace_table(rejected_lines(lines), f"{output}/rejected_lines")
    return lines.drop("line")


def inspect_folders(exports: DataFrame | str) -> DataFrame:
    """Return each file's format and record count, and whether its folder can be converted."""
    files = as_file_list(exports)
    selected_files = as_selected_files(exports)
    parsed = checkpoint_eagerly(
        export_files.parse_files(selected_files).drop("records")
    )
    problems = export_files.folder_problems(files, parsed).select("run_id", "problem")
    file_summaries = lookup(
        export_files.summarize_files(files, parsed), problems, ["run_id"]
    )
    return file_summaries.withColumn("folder_ok", F.isnull("problem")).drop("problem")


def summarise(exports: DataFrame | str, output: str) -> DataFrame:
    """Overwrite ``summaries`` with one JSON document per run, and return them."""
    summaries = summarise_exports(select_data_files(as_files_or_lines(exports)))
    return replace_table(summaries, f"{output}/summaries", JSON_LINES)


def audit(exports: DataFrame | str, runs: DataFrame, output: str) -> DataFrame:
    """Validate each run's export against its request, and write violations to ``faulty_records``."""
    files = select_data_files(as_files_or_lines(exports))
    records = checkpoint_eagerly(export_audit.find_record_violations(files, runs))
    replace_table(records.where(F.array_size("faults") > 0), f"{output}/faulty_records")
    return export_audit.summarize_audit(files, runs, records)


def backfill(
    archive: DataFrame, exports: DataFrame | str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Union the raw archive and the records of all readable export files into one raw table.

    ``origin``, ``origin_id`` and ``record_no`` identify each row's source. Export fields not
    listed in ``fields`` are kept in ``other_fields``, as a map from name to JSON text.
    """
    archived = archive.select(
        F.lit("archive").alias("origin"),
        F.col("seq").alias("origin_id"),
        F.lit(1).cast("bigint").alias("record_no"),
        *(name for name in fields if name in archive.columns),
    )
    selected_files = as_selected_files(exports)
    parsed = export_files.parse_files(selected_files, fields)
    records = export_files.explode_file_records(parsed).where(F.isnotnull("record_no"))
    members = strict_json.parse_member_map(F.col("record"))
    known_keys = list(get_record_keys(*fields).values())
    exported = records.select(
        F.lit("export").alias("origin"),
        F.col("file_id").alias("origin_id"),
        "record_no",
        *fields,
        F.map_filter(members, lambda name, _: ~name.isin(known_keys)).alias(
            "other_fields"
        ),
    )
    return union_batches(archived, exported)
