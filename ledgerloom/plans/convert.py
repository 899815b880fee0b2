"""Convert job: build a snapshot of the latest records in each run's export folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import lenient_long
from ledgerloom.operators import export_files
from ledgerloom.operators.activity import with_amounts
from ledgerloom.operators.grouped import top_n
from ledgerloom.operators.ranking import SNAPSHOT_SIZE
from ledgerloom.sources.export_folders import as_selected_files, list_input
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.stored import replace_table
from ledgerloom.workspace import spooled

_RUN_LAYOUT = Layout(
    "json", shard_by=["run_id"], sort_by=["run_id", "position"], spread="record"
)
_FILE_ORDER = ("file_name", "record_no", "file_id")


def convert(
    exports: DataFrame | str, output: str, limit: int = SNAPSHOT_SIZE
) -> DataFrame:
    """Combine each folder's files, then write and return its latest ``limit`` records.

    ``snapshots`` stores them as flat JSON Lines, newest first, with all original fields.
    ``folder_problems`` lists the folders that have no usable file or an unreadable one.
    """
    if limit < 1:
        raise ValueError("A snapshot holds at least one record.")
    files = list_input(exports, output)
    fields = ("time_stamp", "tx_hash", "value_raw")
    selected_files = as_selected_files(exports)
    parsed = export_files.parse_files(selected_files, fields)
    records = with_amounts(
        export_files.explode_file_records(parsed, strings_only=["tx_hash"])
    )
    has_record = F.isnotnull("record")
    records = records.withColumn(
        "epoch_s", F.when(has_record, lenient_long(F.col("time_stamp")))
    )
    # Rank unreadable files first, so one pass finds both the snapshots and the invalid folders.
    order_by = [F.col("file_format") != "unreadable", F.desc("epoch_s"), *_FILE_ORDER]
    ranked = spooled(top_n(records, ["run_id"], order_by, limit, "position"))

    problems = export_files.folder_problems(files, ranked)
    problems = replace_table(problems, f"{output}/folder_problems")
    snapshots = ranked.where(has_record).join(problems, "run_id", "anti")
    snapshots = snapshots.select(
        "run_id",
        "position",
        "file_name",
        "record_no",
        "epoch_s",
        "tx_hash",
        "value_wei",
        "record",
    )
    return replace_table(snapshots, f"{output}/snapshots", _RUN_LAYOUT)
