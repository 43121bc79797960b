"""Shared fixtures. All tests use one Spark session, whose shared folder is under pytest's temporary directory."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tallyhouse.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import large_data_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: tests run thousands of tiny plans that do not benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield
