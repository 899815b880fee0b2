"""Streaming ingestion of API replies. Pages and retries may arrive separately and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import scans
from ledgerloom.operators.activity import typed
from ledgerloom.plans.ingest import RECORD_SCHEMA
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    AVAILABLE_NOW,
    StreamSettings,
    start_foreach_batch,
)
from ledgerloom.workspace import spooled


def records_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/records", RECORD_SCHEMA, ["run_id"])


def keep_records(
    api_pages: DataFrame,
    runs: DataFrame,
    output: str,
    settings: StreamSettings = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally maintain each run's typed records to match a full replay of its replies.

    A late reply can complete or invalidate a scan, so each reply is classified once and stored,
    and the runs in a micro-batch are recomputed from those classifications. Only replies for those
    runs are read. Bodies are read, and records replaced, only for runs whose pages have changed.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        layout = sharded_layout("run_id", sort_by=["page_no"])
        replies = StoredTable(
            spark, f"{output}/replies", batch_df.schema, layout=layout
        )
        replies.append(batch_df, batch_name)
        new_replies = replies.read_batch(batch_name)
        batch_runs = spooled(
            new_replies.select("run_id").distinct().join(runs, "run_id")
        )
        pages = scans.get_reached_pages(batch_runs, replies.read_keys(batch_runs))
        affected_runs = spooled(
            scans.find_affected_runs(new_replies, batch_runs, pages)
        )
        outcomes = scans.compute_scan_outcomes(affected_runs, pages)
        retained = scans.extract_retained_records(
            replies.read_keys(affected_runs), pages, outcomes
        )
        records = typed(retained).withColumn("is_placeholder", F.lit(False))
        records_table(spark, output).upsert(records, batch_name, clearing=affected_runs)

    return start_foreach_batch(
        scans.classify_replies(api_pages), process_batch, output, settings
    )
