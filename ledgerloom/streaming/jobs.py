"""Registry of named streaming jobs, each reading its input tables from one landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.streaming import (
    activity,
    confirmations,
    corrections,
    dashboard,
    exports,
    pages,
    registry,
    tokens,
)
from ledgerloom.streaming.landing import StreamSettings, read_landing_stream

# Each job's entry point and input tables. All inputs except ``runs`` are streams.
_JOBS = {
    "dashboard": (dashboard.keep_dashboard, *dashboard.STREAMED_TABLES, "runs"),
    "summaries": (activity.keep_summaries, "activity"),
    "volume": (activity.keep_hourly_volume, "activity"),
    "alerts": (activity.raise_alerts, "activity"),
    "pages": (pages.keep_records, "api_pages", "runs"),
    "exports": (exports.load_exports, "export_files"),
    "balances": (tokens.keep_balances, "mint_log"),
    "registry": (registry.keep_registry, "mint_log"),
}
STREAM_NAMES = (*_JOBS, "confirmations", "corrections")


def start(
    spark: SparkSession,
    name: str,
    landing: str,
    runs: DataFrame | None,
    output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start or resume a job that streams Parquet files from ``<landing>/<table>``."""
    if name == "confirmations":
        return confirmations.start_confirmations_stream(
            landing, confirmations.create_wall_clock_ticks(spark), output, settings
        )
    if name == "corrections":
        return corrections.correct_live(spark, landing, output, settings)
    start_job, *tables = _JOBS[name]
    if "runs" in tables and runs is None:
        raise ValueError(f"The job {name} needs the table of runs.")

    def read_source(table: str) -> DataFrame:
        return (
            runs
            if table == "runs"
            else read_landing_stream(spark, f"{landing}/{table}", table)
        )

    return start_job(*map(read_source, tables), output, settings)
