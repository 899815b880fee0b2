"""Maintain one dashboard row per run from streams of exports, upload replies and pins.

Rows can arrive in any order, so the required state is persisted in two tables. ``by_run`` stores
each file's line count and first records, plus every upload reply. ``by_cid`` stores each pin's
preview and the runs that have referenced it. A micro-batch looks up only its own runs and CIDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions import strict_json
from ledgerloom.functions.text import line_count, split_lines
from ledgerloom.operators import uploads
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.export_lines import (
    select_data_files,
    is_jsonl_file,
    is_part_file,
)
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.pins import with_preview
from ledgerloom.operators.summaries import SAMPLE_SIZE, summarise_exports
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import StreamSettings, start_foreach_batch
from ledgerloom.workspace import checkpoint_eagerly

STREAMED_TABLES = ("export_files", "upload_replies", "pins")
REFRESH_SETTINGS = StreamSettings(every="30 seconds")

_DASHBOARD_SCHEMA = """
    run_id BIGINT, n_lines BIGINT, sample_size BIGINT, unique_addresses BIGINT, latest_block STRING,
    data_file STRING, primary_cid STRING, is_accessible BOOLEAN, preview STRING
"""
_BY_CID_SCHEMA = (
    "primary_cid STRING, run_id BIGINT, is_accessible BOOLEAN, preview STRING"
)
_BY_RUN = sharded_layout("run_id")
_BY_CID = sharded_layout("primary_cid", sort_by=["run_id"])


def dashboard_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/dashboard", _DASHBOARD_SCHEMA, ["run_id"], _BY_RUN
    )


def keep_dashboard(
    export_files: DataFrame,
    upload_replies: DataFrame,
    pins: DataFrame,
    runs: DataFrame,
    output: str,
    settings: StreamSettings = REFRESH_SETTINGS,
) -> StreamingQuery:
    """Maintain each run's summary, primary CID and content accessibility in ``dashboard``.

    ``runs`` is a static table. Each of its runs gets a row at startup; other runs are excluded.
    """
    run_ids = runs.select("run_id")
    dashboard = dashboard_table(runs.sparkSession, output)
    new_runs = run_ids.join(dashboard.read(), "run_id", "anti")
    dashboard.upsert(new_runs.withColumn("is_accessible", F.lit(False)))

    run_events = union_batches(
        _truncate_data_files(export_files), upload_replies.drop("replied_at")
    )
    pin_events = with_preview(pins).select(
        F.col("cid").alias("primary_cid"), F.lit(True).alias("is_accessible"), "preview"
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        spark = batch_df.sparkSession
        dashboard = dashboard_table(spark, output)
        run_state = StoredTable(
            spark, f"{output}/by_run", run_events.schema, layout=_BY_RUN
        )
        cid_state = StoredTable(
            spark, f"{output}/by_cid", _BY_CID_SCHEMA, layout=_BY_CID
        )

        batch_df = checkpoint_eagerly(batch_df)
        run_state.append(batch_df.where(F.isnotnull("run_id")), batch)
        batch_run_ids = lookup(batch_df.select("run_id"), run_ids, ["run_id"], "semi")
        updated_runs = checkpoint_eagerly(
            _aggregate_by_run(checkpoint_eagerly(run_state.read_keys(batch_run_ids)))
        )

        cid_updates = union_batches(
            batch_df.where("is_accessible"), updated_runs
        ).dropna(subset="primary_cid")
        cid_state.append(cid_updates, batch)
        cid_history = checkpoint_eagerly(cid_state.read_keys(cid_updates))
        related_run_ids = (
            cid_history.select("run_id").dropna().join(updated_runs, "run_id", "anti")
        )
        related_runs = dashboard.read_keys(related_run_ids).select(updated_runs.columns)
        pinned_cids = cid_history.where("is_accessible").drop("run_id")
        updates_df = union_batches(
            lookup(updated_runs, pinned_cids, ["primary_cid"]).fillna(
                False, ["is_accessible"]
            ),
            lookup(related_runs, pinned_cids, ["primary_cid"], "inner"),
        )
        dashboard.upsert(updates_df, batch)

    return start_foreach_batch(
        union_batches(run_events, pin_events), process_batch, output, settings
    )


def _truncate_data_files(files: DataFrame) -> DataFrame:
    """Truncate candidate data files to their first records, keeping the total in ``n_lines``."""

    def append_to_sample(acc: Column, line: Column) -> Column:
        should_append = (F.size(acc) < SAMPLE_SIZE) & strict_json.is_json_object(line)
        return F.when(should_append, F.array_append(acc, line)).otherwise(acc)

    content = F.col("content")
    sample = F.aggregate(
        split_lines(content), F.array().cast("array<string>"), append_to_sample
    )
    return files.where(is_part_file() | is_jsonl_file()).select(
        "run_id",
        "file_id",
        "file_name",
        line_count(content).alias("n_lines"),
        F.array_join(sample, "\n").alias("content"),
    )


def _aggregate_by_run(history: DataFrame) -> DataFrame:
    files = select_data_files(
        history.select("run_id", "file_id", "file_name", "n_lines", "content")
    )
    manifest = uploads.manifest(
        uploads.resolve_upload_outcomes(history.where(F.isnotnull("artifact_kind")))
    )
    run_metrics = union_batches(
        files.select("run_id", "n_lines"),
        summarise_exports(files).select("run_id", "metrics.*"),
        manifest.select("run_id", "primary_cid"),
    )
    single_value_aggs = (
        F.max(name).alias(name)
        for name in run_metrics.drop("run_id", "n_lines").columns
    )
    return run_metrics.groupBy("run_id").agg(
        F.sum("n_lines").alias("n_lines"), *single_value_aggs
    )
