"""A sink that uploads artifacts to a remote pinning service and returns ``upload_replies`` rows."""

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Protocol
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.uploads import (
    ARTIFACT_KEY,
    MAX_ATTEMPTS,
    RETRYING_PROVIDER,
    is_transient,
)
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import register_helpers_by_value
from ledgerloom.sources.remote import RateLimit, Reply, send_request
from ledgerloom.workspace import spooled

UPLOADS_PER_SECOND = 3
RETRY_WAIT_S = 2.0
FILE_NAMES = {
    "image": "chart.png",
    "data": "activity.jsonl",
    "metadata": "metadata.json",
}
_REPLIES_PER_BATCH = 100


class PinningService(Protocol):
    """Upload client. ``provider`` ('pinner', 'bucket' or 'node') sets retries and reply format."""

    provider: str

    def upload(self, file_name: str, content: Iterable[bytes]) -> Reply: ...


@dataclass(frozen=True)
class HttpPinningService:
    """Streams files as multipart forms. A bearer token comes from the executor's environment."""

    url: str
    provider: str = RETRYING_PROVIDER
    token_variable: str | None = "PINNING_TOKEN"

    def upload(self, file_name: str, content: Iterable[bytes]) -> Reply:
        boundary = uuid.uuid4().hex
        headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
        if self.token_variable:
            token = os.environ.get(self.token_variable)
            if not token:
                raise RuntimeError(
                    f"Set {self.token_variable} in the executors' environment."
                )
            headers["Authorization"] = f"Bearer {token}"
        part_header = (
            f"--{boundary}\r\n"
            f'Content-Disposition: form-data; name="file"; filename="{file_name}"\r\n'
            "Content-Type: application/octet-stream\r\n\r\n"
        )
        body = chain(
            [part_header.encode()], content, [f"\r\n--{boundary}--\r\n".encode()]
        )
        return send_request(Request(self.url, body, headers))


def upload(
    parts: DataFrame, service: PinningService, limit: RateLimit | None = None
) -> DataFrame:
    """Upload each artifact, given as ``part`` and ``content`` rows, and return every reply.

    Parts are streamed through a task, so only the service limits artifact size. After a transient
    failure, the artifact is re-read for the next attempt. A retried task repeats its uploads,
    which is idempotent because the service is content-addressed.
    """
    limit = limit or RateLimit(UPLOADS_PER_SECOND)
    pending = parts.withColumn("not_before_s", F.lit(0.0))
    replies = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        replies.append(spooled(_run_upload_attempt(pending, attempt, service, limit)))
        status = F.col("http_status")
        retryable = replies[-1].where(is_transient(status))
        if service.provider != RETRYING_PROVIDER or retryable.isEmpty():
            break
        backoff_s = RETRY_WAIT_S * F.when(status == 429, attempt).otherwise(1)
        retry_at = (F.col("replied_at").cast("double") + backoff_s).alias(
            "not_before_s"
        )
        pending = lookup(
            parts, retryable.select(*ARTIFACT_KEY, retry_at), ARTIFACT_KEY, "inner"
        )
    return union_batches(*replies)


def _run_upload_attempt(
    parts: DataFrame, attempt: int, service: PinningService, limit: RateLimit
) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS["upload_replies"])
    arrow_schema = to_arrow_schema(schema)
    upload_key = (*ARTIFACT_KEY, "not_before_s")

    def upload_artifacts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (run_id, kind, not_before_s), part_rows in groupby(
            rows, itemgetter(*upload_key)
        ):
            replied_at = limit.take_turn(not_before_s - limit.clock.seconds())
            reply = service.upload(
                FILE_NAMES[kind], (part["content"] for part in part_rows)
            )
            metadata = {
                "attempt": attempt,
                "provider": service.provider,
                "replied_at": replied_at,
            }
            yield {
                "run_id": run_id,
                "artifact_kind": kind,
                **metadata,
                **reply._asdict(),
            }

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(upload_artifacts(batches), _REPLIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    register_helpers_by_value()
    return (
        parts.repartition(limit.lanes, *ARTIFACT_KEY)
        .sortWithinPartitions(*ARTIFACT_KEY, "part")
        .select(*upload_key, "content")
        .mapInArrow(upload_partition, schema)
    )
