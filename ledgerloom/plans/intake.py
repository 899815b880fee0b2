"""Import jobs for external files: compressed export folders and JSON array dumps."""

import re
import uuid
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.operators.grouped import (
    lookup,
    with_ordered_id,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.sources import filesystem
from ledgerloom.sources.export_folders import read_export_records
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.stored import replace_table

PART_NAME = "part-00000.jsonl"

_RUN_LAYOUT = Layout(
    "json", shard_by=["run_id"], sort_by=["run_id", "position"], spread="record"
)
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt(\.snappy)?")
_RESERVED_FIELDS = ("run_id", "position", "_source")


def unpack_exports(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Overwrite ``unpacked`` with the records at ``path`` as plain JSON Lines and return them.

    Downstream stages accept this table as an export. Each line contains all of the record's fields
    plus ``run_id``, ``position`` and a ``_source`` lineage struct. Record fields that collide with
    these reserved names are moved to ``_source.displaced``.

    Corrupt or unreadable files are skipped entirely and listed in ``skipped_files`` with a reason.
    """
    filesystem.check_no_path_overlap(spark, output, path)
    files, records = read_export_records(spark, path)
    reason = F.coalesce("damage", F.lit("not_json_objects")).alias("reason")
    skipped = files.where(F.col("file_format") == "unreadable")
    skipped = skipped.select(
        "run_id", "file_name", "compression", reason, "first_bad_item"
    )
    replace_table(skipped, f"{output}/skipped_files")

    ordered_files = with_ordered_id(
        files.where("n_records > 0"), ["run_id", "file_name", "file_id"], "place"
    )
    ordered_files = with_running_aggregates(
        ordered_files, ["run_id"], ["place"], {"n_before": running_sum("n_records")}
    )
    may_collide = F.col("record").rlike(rf'"({"|".join(_RESERVED_FIELDS)})"|\\u00')
    members = strict_json.parse_member_map(F.when(may_collide, F.col("record")))
    collisions = F.map_filter(members, lambda name, _: name.isin(*_RESERVED_FIELDS))
    displaced = F.nullif(strict_json.member_map_to_json(collisions), F.lit("{}")).alias(
        "displaced"
    )
    lines = lookup(records, ordered_files, ["file_id"], "inner").select(
        "run_id",
        (F.col("n_before") + F.col("record_no")).alias("position"),
        F.struct("file_name", "record_no", "compression", displaced).alias("_source"),
        "record",
    )
    return replace_table(lines, f"{output}/unpacked", _RUN_LAYOUT)


def import_array(spark: SparkSession, path: str, output: str) -> str:
    """Convert the JSON array at ``path`` to a single JSON Lines file and return that file's path.

    ``output`` is the target file if it has an extension, and the parent folder otherwise. Element
    order and text are preserved exactly, except for line breaks. The input may be compressed and
    of any size. If it is not a single array of objects, ValueError is raised and existing output
    is left unchanged. Otherwise any existing file is backed up to ``<output>_replaced`` and
    overwritten.
    """
    output = output.rstrip("/")
    target = output if PurePosixPath(output).suffix else f"{output}/{PART_NAME}"
    if not filesystem.is_file(spark, path):
        raise ValueError(f"{path} is not a single file.")
    filesystem.check_no_path_overlap(spark, target, path)
    if filesystem.is_folder(spark, target):
        raise ValueError(f"The output path {target} names a file, but is a folder.")

    files, records = read_export_records(spark, path)
    file = files.first()
    if file.file_format != "document":
        item_error = (
            file.first_bad_item and f"item {file.first_bad_item} is no whole object"
        )
        reason = file.damage or item_error or "it opens no array"
        raise ValueError(f"{path} is not one JSON array of objects: {reason}.")
    write_single_file(
        records.orderBy("record_no").select("record"), target, f"{output}_replaced"
    )
    return target


def write_single_file(
    lines: DataFrame, path: str, backup_folder: str, line_sep: str = "\n"
) -> None:
    """Write a sorted string column to a single file that becomes visible only when complete.

    Tasks write part files, which are then concatenated. File systems with native concatenation,
    such as HDFS, do this without copying data. Elsewhere the parts must be copied anyway, so they
    are staged compressed.
    """
    spark = lines.sparkSession
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    staging = f"{folder}/_unfinished-{uuid.uuid4().hex[:12]}"
    compression = "none" if filesystem.can_concatenate(spark, staging) else "snappy"
    try:
        lines.write.text(staging, compression=compression, lineSep=line_sep)
        parts = sorted(
            (int(match[1]), int(match[2]), entry.path)
            for entry in filesystem.entries(spark, staging)
            if entry.size and (match := _PART_FILE_PATTERN.fullmatch(entry.name))
        )
        filesystem.concatenate_files(
            spark, [part for *_, part in parts], f"{staging}/all"
        )
        filesystem.move(spark, path, f"{backup_folder}/{name}")
        filesystem.move(spark, f"{staging}/all", path)
    finally:
        filesystem.delete(spark, staging)
