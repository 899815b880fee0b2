"""Tests for the remote source and sink, using fake services that run inside Spark tasks.

All responses, API keys and tokens are synthetic.
"""

import io
import json
import sys
from dataclasses import dataclass
from itertools import pairwise
from urllib import request
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle

from ledgerloom.operators import scans
from ledgerloom.plans.ingest import fetch_activity
from ledgerloom.plans.publish import pin_remotely
from ledgerloom.sources.activity_api import HttpActivityApi
from ledgerloom.sources.pinning import HttpPinningService, upload
from ledgerloom.sources.remote import Clock, RateLimit, Reply
from ledgerloom.sources.stored import StoredTable
from tests.helpers import address, build_arrow_table, collect_sorted_rows, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeClock(Clock):
    now: float = 1000.0

    def seconds(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def limit(requests_per_second=10_000, lanes=1):
    return RateLimit(requests_per_second, lanes, FakeClock())


def get_reply_intervals(replies_df, timestamp_col):
    timestamps = [
        timestamp for (timestamp,) in collect_sorted_rows(replies_df, timestamp_col)
    ]
    return [
        (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
    ]


def make_result_reply(result):
    return Reply(200, json.dumps({"result": result}))


def test_pagination_stops_at_same_page_as_scan_replay(spark, output):
    terminal_replies = {
        1: make_result_reply([{}]),
        2: make_result_reply([]),
        3: make_result_reply("slow down"),
        4: Reply(204, ""),
    }

    def fake_api(run, page_no):
        return (
            terminal_replies[run["run_id"]]
            if page_no == 2 and run["run_id"] < 5
            else make_result_reply([{}, {}])
        )

    runs_df = table(spark, "runs", [{}] * 5 + [{"account": None}])
    replies_df = fetch_activity(runs_df, fake_api, output, limit(lanes=3))
    assert collect_sorted_rows(replies_df.groupBy("run_id").count()) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
    ]
    assert collect_sorted_rows(
        scans.replay(runs_df, replies_df), "run_id", "outcome", "n_records"
    ) == [
        (1, "short_page", 3),
        (2, "empty", 2),
        (3, "api_error", 2),
        (4, "failed", 0),
        (5, "max_pages", 10),
        (6, "invalid_account", 0),
    ]


def test_task_retry_mid_scan_does_not_duplicate_replies(spark, output):
    def flaky_api(run, page_no):
        if page_no == 150 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return make_result_reply([{}, {}])

    replies_df = fetch_activity(
        table(spark, "runs", [{"max_pages": 200}]), flaky_api, output, limit()
    )
    assert sorted(collect_sorted_rows(replies_df, "page_no")) == [
        (page_no,) for page_no in range(1, 201)
    ]


def test_retries_use_exponential_backoff_until_max_attempts(spark, output):
    replies_df = fetch_activity(
        table(spark, "runs", [{}]), lambda *_: Reply(503, ""), output, limit()
    )
    assert get_reply_intervals(replies_df, "fetched_at") == pytest.approx(
        [0.5, 1, 2, 4, 8, 16], abs=0.001
    )


def test_concurrent_requests_respect_global_rate_limit(spark, output):
    runs_df = table(spark, "runs", [{"page_size": 1}] * 40)
    replies_df = fetch_activity(
        runs_df, lambda *_: make_result_reply([{}]), output, limit(5, lanes=4)
    )
    intervals = get_reply_intervals(replies_df, "fetched_at")
    assert min(sum(intervals[i : i + 5]) for i in range(len(intervals) - 4)) > 1
    assert intervals[:20] == pytest.approx([1 / 5] * 20, rel=0.03)


@dataclass
class EchoService:
    """Fake pinning service that returns a file's content as its CID.

    When `is_down` is set, numeric content is returned as the HTTP status code instead.
    """

    provider: str = "pinner"
    is_down: bool = True

    def upload(self, file_name, content):
        content = b"".join(content)
        if self.is_down and content.strip().isdigit():
            return Reply(int(content), "")
        return Reply(
            200, json.dumps(dict.fromkeys(["IpfsHash", "Hash"], content.decode()))
        )


def run_pinning(spark, output, service, contents):
    files = [
        {"run_id": run_id, "content": text} for run_id, text in enumerate(contents, 1)
    ]
    images_df = table(spark, "chart_images", [{"content": b"picture"}])
    lookup_dfs = table(spark, "runs", []), table(spark, "chains", [])
    exports_df = table(spark, "export_files", files)
    results_df = pin_remotely(
        exports_df, images_df, *lookup_dfs, service, output, limit()
    )
    return results_df, StoredTable.open(spark, f"{output}/upload_replies").read()


def test_uploads_retry_deduplicate_content_and_resume(spark, output):
    contents = ["same", "same", "429", "401"]
    results_df, replies_df = run_pinning(spark, output, EchoService(), contents)
    assert collect_sorted_rows(
        results_df, "run_id", "artifact_kind", "n_attempts", "outcome"
    ) == [
        (1, "data", 1, "pinned"),
        (1, "image", 1, "pinned"),
        (1, "metadata", 1, "pinned"),
        (2, "data", 1, "pinned"),
        (3, "data", 3, "unavailable"),
        (4, "data", 1, "refused"),
    ]
    assert replies_df.count() == 7
    assert get_reply_intervals(
        replies_df.where("run_id = 3"), "replied_at"
    ) == pytest.approx([2, 4], abs=0.001)
    metadata = json.loads(results_df.where("artifact_kind = 'metadata'").first().cid)
    assert (metadata["image"], metadata["attributes"][2]["value"]) == (
        "ipfs://picture",
        "same\n",
    )

    results_df, replies_df = run_pinning(
        spark, output, EchoService(is_down=False), contents
    )
    assert set(collect_sorted_rows(results_df, "outcome")) == {("pinned",)}
    assert replies_df.count() == 7 + 2


def test_uploads_to_other_providers_are_not_retried(spark, output):
    results_df, _ = run_pinning(spark, output, EchoService("node"), ["503"])
    data_results_df = results_df.where("artifact_kind = 'data'")
    assert collect_sorted_rows(data_results_df, "n_attempts", "outcome") == [
        (1, "unavailable")
    ]


@dataclass
class ChunkSizeService:
    provider: str = "node"

    def upload(self, file_name, content):
        return Reply(200, json.dumps([len(chunk) for chunk in content]))


def test_large_artifact_upload_streams_all_chunks(spark):
    content_expr = "binary(repeat('x', 1000000)) AS content"
    parts_df = spark.range(110).selectExpr(
        "1L run_id", "'data' artifact_kind", "id part", content_expr
    )
    (reply,) = upload(parts_df, ChunkSizeService(), limit()).collect()
    assert json.loads(reply.body) == [10**6] * 110


@pytest.fixture
def sent(monkeypatch):
    """Capture outgoing HTTP requests and respond to each with status 429."""
    requests = []

    def fake_urlopen(http_request, timeout):
        requests.append(http_request)
        raise HTTPError(http_request.full_url, 429, "", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    return requests


def test_api_request_requires_key_and_sets_query_params(spark, sent, monkeypatch):
    api, (run,) = (
        HttpActivityApi("https://api.example/v2"),
        build_arrow_table("runs", [{}]).to_pylist(),
    )
    monkeypatch.delenv(api.key_variable, raising=False)
    with pytest.raises(RuntimeError, match=api.key_variable):
        api(run, 3)
    monkeypatch.setenv(api.key_variable, "made-up")
    assert api(run, 3) == Reply(429, "later")
    query_params = dict(parse_qsl(urlsplit(sent[0].full_url).query))
    expected_params = {
        "action": "txlist",
        "address": address(1),
        "page": "3",
        "offset": "2",
    }
    assert query_params.items() >= (expected_params | {"apikey": "made-up"}).items()


def test_upload_request_sends_bearer_token_and_multipart_body(sent, monkeypatch):
    service = HttpPinningService("https://pin.example/add")
    monkeypatch.setenv(service.token_variable, "made-up")
    service.upload("chart.png", [b"\x00by", b"tes"])
    form_data = b"".join(sent[0].data)
    assert sent[0].get_header("Authorization") == "Bearer made-up"
    assert b'filename="chart.png"' in form_data
    assert b"\r\n\r\n\x00bytes\r\n" in form_data


def test_connection_error_returns_empty_reply(monkeypatch):
    def failing_urlopen(http_request, timeout):
        raise URLError("no route")

    monkeypatch.setattr(request, "urlopen", failing_urlopen)
    service = HttpPinningService("https://pin.example/add", "node", token_variable=None)
    assert service.upload("chart.png", []) == Reply(None, None)
