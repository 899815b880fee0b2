"""Compare each built-in query with its brute-force reference and, if available, its SQL version."""

import importlib
import json
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from ledgerloom.queries.catalogue import QUERIES
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import ROWS_PER_SLICE_SETTING
from tests.brute_force.basics import Tables, compact_json
from tests.helpers import assert_same_rows, collect_sorted_rows, arrow_to_tuples

# These queries have no single correct result; test_estimates checks their guarantees.
APPROXIMATE_QUERIES = {
    "approx_amount_quantiles",
    "approx_distinct_addresses",
    "forecast_gas_price",
    "frequent_addresses",
    "predict_failed_transactions",
    "segment_accounts",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


def brute_force(name, folder):
    module = QUERIES[name].__module__.rsplit(".", 1)[1]
    return getattr(importlib.import_module(f"tests.brute_force.{module}"), name)(
        Tables(folder)
    )


def normalize_result(result_df):
    """Collect sorted rows, reserializing metadata JSON so that escaping differences are ignored."""
    rows = collect_sorted_rows(result_df)
    if result_df.columns[-1] == "metadata_json":
        return [(*row[:-1], compact_json(json.loads(row[-1]))) for row in rows]
    return rows


def get_query_sql(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture(scope="module")
def sample_database(sample_folder):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        yield conn


def start_queries_concurrently(request, spark, folder, settings=None):
    """Start the selected queries concurrently, since each leaves most cores idle on tiny tables."""

    def run_query(name):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folder)
        return result_df.columns, normalize_result(result_df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_folder):
    yield from start_queries_concurrently(request, spark, sample_folder)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_folder):
    yield from start_queries_concurrently(
        request, spark, odd_folder, {ROWS_PER_SLICE_SETTING: "10"}
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_folder):
    yield from start_queries_concurrently(request, spark, empty_folder)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_sample_tables(
    on_sample, sample_folder, sample_database, name
):
    columns, rows = on_sample[name].result()
    assert rows
    assert_same_rows(rows, brute_force(name, sample_folder))
    if sql := get_query_sql(name):
        sql_result = sample_database.sql(sql).to_arrow_table()
        assert columns == sql_result.column_names
        assert_same_rows(rows, arrow_to_tuples(sql_result))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_edge_cases_with_hot_keys_split(on_odd, odd_folder, name):
    _, rows = on_odd[name].result()
    assert rows
    assert_same_rows(rows, brute_force(name, odd_folder))


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(on_empty, name):
    _, rows = on_empty[name].result()
    assert rows == []
