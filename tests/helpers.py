"""Helpers for building small test tables and comparing results."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import temporary_settings

START_TIME = datetime(2025, 2, 1, tzinfo=UTC)


def address(number):
    return f"0x{number:040x}"


def tx_hash(number):
    return f"0x{number:064x}"


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def lines(*records):
    return "".join(json.dumps(record) + "\n" for record in records)


def page(run_id, page_no, records):
    return {
        "run_id": run_id,
        "page_no": page_no,
        "body": json.dumps({"result": records}),
    }


# Default values for columns that a test does not set.
_DEFAULTS = {
    "activity": {
        "fetched_at": START_TIME,
        "chain_id": 1,
        "account": address(1),
        "feed": "txlist",
    },
    "runs": {
        "started_at": START_TIME,
        "chain_id": 1,
        "account": address(1),
        "feed": "txlist",
        "start_block": 0,
        "end_block": 99_999_999,
        "sort_order": "asc",
        "page_size": 2,
        "max_pages": 5,
    },
    "api_pages": {
        "run_id": 1,
        "attempt": 1,
        "fetched_at": START_TIME,
        "http_status": 200,
    },
    "export_files": {"run_id": 1, "file_name": "part-00000", "written_at": START_TIME},
    "chart_images": {"drawn_at": START_TIME},
    "pins": {"pinned_at": START_TIME},
    "submissions": {"run_id": 1, "send_kind": "mint", "sent_at": START_TIME},
    "rpc_replies": {"called_at": START_TIME, "http_status": 200},
    "mint_log": {
        "logged_at": START_TIME,
        "tx_hash": tx_hash(1),
        "token_uri": "ipfs://a",
    },
}


def build_arrow_table(name, rows):
    """Build an input table from dicts. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    rows_with_defaults = [
        {schema.names[0]: row_number, **_DEFAULTS.get(name, {}), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark, name, rows):
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(name, rows), path)


def arrow_to_tuples(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows):
    def non_float_sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return sort_rows(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_bytes_read(spark, action):
    """Run ``action`` and return its result and the number of bytes Spark read from local files.

    Vectored reads are temporarily disabled because Hadoop does not count them. The I/O buffer size
    is also reduced, since read-ahead would otherwise cover entire columns of small test tables.
    """
    settings = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "2048",
    }

    def get_total_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(
            stats.getBytesRead() for stats in fs_stats if stats.getScheme() == "file"
        )

    with temporary_settings(spark, settings):
        bytes_before = get_total_bytes_read()
        return action(), get_total_bytes_read() - bytes_before


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total size of its shuffled data in bytes."""

    def sum_shuffle_bytes(plan):
        name, children = plan.nodeName(), plan.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        node_bytes = (
            plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    with temporary_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
