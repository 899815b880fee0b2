"""Run ingest, convert and chart in sequence. Each stage reads only the previous stage's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.activity import normalize_records, union_batches
from ledgerloom.operators.export_lines import read_lines
from ledgerloom.operators.ranking import CHART_BARS, SNAPSHOT_SIZE
from ledgerloom.operators.scans import UNUSABLE_OUTCOMES
from ledgerloom.plans.chart import chart
from ledgerloom.plans.convert import convert
from ledgerloom.plans.ingest import (
    PageSource,
    ingest,
    open_records_table,
    open_scans_table,
)
from ledgerloom.sources.stored import StoredTable, replace_table


def ingest_and_chart(
    runs: DataFrame,
    pages: PageSource,
    output: str,
    limit: int = SNAPSHOT_SIZE,
    k: int = CHART_BARS,
) -> DataFrame:
    """Return the chart bars of all runs ingested into ``output``, joined to their source records.

    ``runs_without_bars`` lists every other run with a reason: how its scan failed, or why its
    snapshot cannot be charted.
    """
    spark = runs.sparkSession
    ingest(runs, pages, output)
    snapshots = convert(f"{output}/records", output, limit)
    series = chart(f"{output}/snapshots", output, k)

    scans = open_scans_table(spark, output).read()
    rejected = StoredTable.open(spark, f"{output}/rejected_runs").read()
    failed = scans.where(F.col("outcome").isin(*UNUSABLE_OUTCOMES))
    reasons = failed.select("run_id", "outcome").union(
        rejected.select("run_id", "verdict")
    )
    replace_table(reasons.toDF("run_id", "reason"), f"{output}/runs_without_bars")

    ingested = open_records_table(spark, output).read().select("run_id")
    counts = (
        union_batches(ingested, snapshots.select("run_id", "position"))
        .groupBy("run_id")
        .agg(
            F.count_if(F.isnull("position")).alias("n_ingested"),
            F.count("position").alias("n_snapshot"),
        )
    )
    bars = series.select(
        "run_id", F.col("line_no").alias("position"), "rank", "value_label"
    )
    charted = snapshots.join(bars, ["run_id", "position"]).withColumnRenamed(
        "record", "line"
    )
    return (
        normalize_records(read_lines(charted, ["tx_hash", "time_stamp"]))
        .join(counts, "run_id")
        .select(
            "run_id",
            "rank",
            F.col("position").alias("snapshot_position"),
            "epoch_s",
            "tx_hash",
            "value_wei",
            "value_label",
            "n_ingested",
            "n_snapshot",
        )
    )
