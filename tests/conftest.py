"""Shared fixtures for Spark sessions, test datasets and query results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache
from pathlib import Path

import pytest

from cardsentry import queries
from cardsentry.session import build_session
from cardsentry.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="what to check the queries on: folders of TEST_DATA_DIR, 'awkward[SEED]' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("tables", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        # Use a zone far from UTC with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler; its overhead outweighs the gain on tiny inputs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            f" -Dderby.stream.error.file={scratch_dir / 'derby.log'}"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with auto-broadcast disabled, to exercise the code paths for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """A function that resolves a dataset name to its path, writing synthetic data on first use."""

    @cache
    def get_dataset_path(name: str) -> str:
        if name != "empty" and not name.startswith("awkward"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.exit(
                    "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", 4
                )
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        rows = (
            {}
            if name == "empty"
            else generate_edge_case_tables(int(name.removeprefix("awkward") or 0))
        )
        return write_tables(tmp_path_factory.mktemp(name), rows)

    return get_dataset_path


@pytest.fixture
def data_dir(folder_of, tables):
    return folder_of(tables)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, shuffling_spark, folder_of):
    """Futures for the queries that the selected tests need.

    Each uses at most one core on small tables, so they run concurrently, alongside the tests.
    """
    catalog = queries.catalog()

    def run_query(query: str, tables: str, dataset_path: str):
        session = shuffling_spark if tables.startswith("awkward") else spark
        return catalog[query](session, dataset_path).toArrow()

    tests = (item for item in request.session.items if "result" in item.fixturenames)
    required_queries = dict.fromkeys(
        (t.callspec.params["query"], t.callspec.params["tables"]) for t in tests
    )
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (query, tables): (
            stream_pool if query.startswith("stream") else batch_pool
        ).submit(run_query, query, tables, folder_of(tables))
        for query, tables in required_queries
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """The result of the test's parametrized query, as an Arrow table."""
    return running_queries[query, tables].result()


@pytest.fixture
def monkeypatch(running_queries, monkeypatch):
    """Wait for background queries to finish so that patches cannot affect them."""
    wait(running_queries.values())
    return monkeypatch


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
