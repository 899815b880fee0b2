"""Fetch ``api_pages`` rows from the live activity API."""

import json
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Any
from urllib.parse import urlencode
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.scans import HTTP_OK, MAX_RETRIES, RETRYABLE_STATUSES
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import register_helpers_by_value
from ledgerloom.sources.remote import RateLimit, Reply, send_request

REQUESTS_PER_SECOND = 5
FIRST_RETRY_WAIT_S = 0.5
_REPLIES_PER_BATCH = 100

# Maps API query parameters to the run columns that supply their values.
_PARAMETERS = {
    "chainid": "chain_id",
    "action": "feed",
    "address": "account",
    "startblock": "start_block",
    "endblock": "end_block",
    "offset": "page_size",
    "sort": "sort_order",
}

Run = Mapping[str, Any]
ActivityApi = Callable[[Run, int], Reply]


@dataclass(frozen=True)
class HttpActivityApi:
    """HTTP client that fetches one page of a run from a block explorer's account API.

    The API key is read from the executor's environment to keep it out of query plans and logs.
    """

    url: str
    key_variable: str = "ACTIVITY_API_KEY"

    def __call__(self, run: Run, page_no: int) -> Reply:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"Set {self.key_variable} in the executors' environment."
            )
        query = {parameter: run[column] for parameter, column in _PARAMETERS.items()}
        query |= {"module": "account", "page": page_no, "apikey": api_key}
        return send_request(Request(f"{self.url}?{urlencode(query)}"))


def fetch_pages(
    runs: DataFrame, api: ActivityApi, limit: RateLimit | None = None
) -> DataFrame:
    """Fetch pages for each run with a valid account and return all responses, including failures.

    Every evaluation of the result repeats the requests, so write it once and read it back.
    """
    limit = limit or RateLimit(REQUESTS_PER_SECOND)
    schema = StructType.fromDDL(TABLE_SCHEMAS["api_pages"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_runs = (run for batch in batches for run in batch.to_pylist())
        responses = (
            response for run in partition_runs for response in _scan(run, api, limit)
        )
        for rows in batched(responses, _REPLIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    register_helpers_by_value()
    requests = filter_valid_addresses(runs, "account").select(
        "run_id", "max_pages", *_PARAMETERS.values()
    )
    partitioned = requests.repartition(limit.lanes, "run_id").sortWithinPartitions(
        "run_id"
    )
    return partitioned.mapInArrow(fetch_partition, schema)


def _scan(run: Run, api: ActivityApi, limit: RateLimit) -> Iterator[dict]:
    backoffs = [0.0] + [FIRST_RETRY_WAIT_S * 2**retry for retry in range(MAX_RETRIES)]
    for page_no in range(1, run["max_pages"] + 1):
        for attempt, backoff_s in enumerate(backoffs, start=1):
            fetched_at = limit.take_turn(backoff_s)
            response = api(run, page_no)
            request_key = {
                "run_id": run["run_id"],
                "page_no": page_no,
                "attempt": attempt,
            }
            yield {**request_key, "fetched_at": fetched_at, **response._asdict()}
            if response.http_status not in RETRYABLE_STATUSES:
                break
        if _count_reply_records(response) < max(run["page_size"], 1):
            return


def _count_reply_records(response: Reply) -> int:
    try:
        result = json.loads(response.body, parse_int=str)["result"]
    except (ValueError, TypeError, KeyError):
        return 0
    return (
        len(result)
        if response.http_status == HTTP_OK and isinstance(result, list)
        else 0
    )
