"""Reliability metrics for remote services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import utc_date
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.scans import REPLY_KEY
from ledgerloom.operators.uploads import ARTIFACT_KEY

_DAYS_PER_WEEK = 7


def compute_daily_health(
    api_pages: DataFrame, upload_replies: DataFrame, rpc_replies: DataFrame
) -> DataFrame:
    """Count calls per service, UTC date and HTTP status class, with a rolling 7-day failure rate."""
    provider = F.concat(F.lit("upload:"), "provider")
    calls = union_batches(
        _get_distinct_calls(api_pages, REPLY_KEY, F.lit("api"), "fetched_at"),
        _get_distinct_calls(
            upload_replies, (*ARTIFACT_KEY, "attempt"), provider, "replied_at"
        ),
        _get_distinct_calls(rpc_replies, ("call_id",), F.lit("rpc"), "called_at"),
    )
    status = F.col("http_status")
    status_counts = {
        "n_ok": F.count_if(status.between(200, 299)),
        "n_throttled": F.count_if(status == 429),
        "n_server_error": F.count_if(status.between(500, 599)),
        "n_no_answer": F.count_if(status.isNull()),
    }
    daily = calls.groupBy("service", "call_date").agg(
        F.count("*").alias("n_calls"),
        *(count.alias(name) for name, count in status_counts.items()),
        (F.count("*") - sum(status_counts.values())).alias("n_other"),
    )
    service_window = Window.partitionBy("service").orderBy(F.unix_date("call_date"))
    window_7d = service_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    failures = F.sum(F.col("n_calls") - F.col("n_ok")).over(window_7d)
    return daily.withColumn(
        "failure_rate_7d", failures / F.sum("n_calls").over(window_7d)
    )


def _get_distinct_calls(
    replies: DataFrame, keys: tuple[str, ...], service: Column, time_col: str
) -> DataFrame:
    call_date = utc_date(F.col(time_col)).alias("call_date")
    calls = replies.select(*keys, service.alias("service"), call_date, "http_status")
    return calls.distinct().drop(*keys)
