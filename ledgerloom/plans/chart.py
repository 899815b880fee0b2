"""Chart job: rank the largest transfers in each run's JSON Lines and render them as an image."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import with_amounts
from ledgerloom.operators.export_lines import (
    RECORD_ORDER,
    select_data_files,
    is_record,
    read_lines,
    rejected_lines,
)
from ledgerloom.operators.pictures import draw_charts
from ledgerloom.operators.quality import classify_amounts
from ledgerloom.operators.ranking import CHART_BARS, chart_series
from ledgerloom.sources.export_folders import list_input, as_files_or_lines
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.stored import StoredTable, replace_table
from ledgerloom.workspace import checkpoint_eagerly

_RUN_LAYOUT = Layout(shard_by=["run_id"], sort_by=("run_id", "rank"))


def chart(exports: DataFrame | str, output: str, k: int = CHART_BARS) -> DataFrame:
    """Rank each run's ``k`` largest amounts, write them to ``chart_series`` and return them.

    One invalid amount rejects the whole run, so that a chart never hides bad data.
    ``rejected_runs`` records why a run has no series ('bad_value', 'no_values' or 'no_records'),
    and ``skipped_lines`` lists the lines that are not records.
    """
    files = list_input(exports, output)
    lines = read_lines(select_data_files(as_files_or_lines(exports)), ["value_raw"])
    lines = checkpoint_eagerly(
        lines.withColumn("line", F.when(~is_record(), F.col("line")))
    )
    replace_table(rejected_lines(lines), f"{output}/skipped_lines")

    records = lines.where(is_record())
    validation_results = classify_amounts(
        records.withColumn("seq", F.struct(*RECORD_ORDER)), ["run_id"]
    )
    validation_results = checkpoint_eagerly(
        files.select("run_id")
        .distinct()
        .join(validation_results, "run_id", "left")
        .fillna({"verdict": "no_records", "n_rows": 0})
        .withColumnsRenamed({"n_rows": "n_records", "first_bad_seq": "first_bad_line"})
    )
    is_ok = F.col("verdict") == "ok"
    replace_table(validation_results.where(~is_ok), f"{output}/rejected_runs")

    amount_records = with_amounts(records.where(F.isnotnull("value_raw")))
    bar_cols = ("rank", "label", "file_id", "line_no", "value_eth", "value_label")
    series = (
        chart_series(amount_records, ["run_id"], k, ties=RECORD_ORDER)
        .join(validation_results.where(is_ok), "run_id")
        .select("run_id", *bar_cols, "n_records")
    )
    return replace_table(series, f"{output}/chart_series", _RUN_LAYOUT)


def draw(exports: DataFrame | str, output: str, k: int = CHART_BARS) -> DataFrame:
    """Run ``chart`` and write the rendered images to ``chart_images``, ready for publishing.

    Runs without records get a no-data placeholder image; runs with unusable amounts get no image.
    """
    series = chart(exports, output, k)
    rejected = StoredTable.open(series.sparkSession, f"{output}/rejected_runs").read()
    rendered = draw_charts(series, rejected.where(F.col("verdict") == "no_records"))
    images = rendered.select(
        "run_id", F.current_timestamp().alias("drawn_at"), "content"
    )
    return replace_table(images, f"{output}/chart_images")
