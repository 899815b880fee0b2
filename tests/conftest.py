import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import build_session
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import read_landing_stream
from tests.helpers import collect_sorted_rows, write_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies.

    As on a cluster, a failed task is retried once, and Python workers cannot import the package
    from their working directory.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, TABLE_SCHEMAS, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    """Return a function that reads the sorted rows of a table written under ``output``."""

    def read_rows(name, *columns):
        return collect_sorted_rows(
            StoredTable.open(spark, f"{output}/{name}").read(), *columns
        )

    return read_rows


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to a table's landing directory and returns its stream."""
    file_numbers = count()

    def land_rows(name, *rows):
        write_table(tmp_path / name / f"{next(file_numbers)}.parquet", name, rows)
        return read_landing_stream(spark, str(tmp_path / name), name)

    return land_rows


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a function that runs a job, fails it after ``after`` commits, then restarts it."""
    original_commit = StoredTable._commit

    def run_with_restart(start_job, *job_args, after=1):
        commit_counter = count(1)

        def commit_then_fail(self, *args, **kwargs):
            original_commit(self, *args, **kwargs)
            if next(commit_counter) == after:
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_job(*job_args).awaitTermination()
        start_job(*job_args).awaitTermination()

    return run_with_restart
