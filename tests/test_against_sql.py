"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from importlib import import_module
from importlib.util import find_spec
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tallyhouse.cli import named_queries
from tallyhouse.errors import EmptyDelivery
from tests.support import (
    assert_matches_sql,
    large_data_paths,
    get_physical_plan,
    sample_folder,
    session_settings,
    write_tables,
)

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_scalable(df: DataFrame) -> None:
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )


@contextmanager
def guarded_writes(spark) -> Iterator[None]:
    """Run `assert_scalable` on every DataFrame written, since a job's result is only a scan of its output table."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    with patch.object(
        dataframe_cls,
        "write",
        property(lambda df: assert_scalable(df) or get_writer(df)),
    ):
        yield


def compare(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_scalable(result_df)
    assert_matches_sql(result_df, folder, get_reference_sql(name))


@contextmanager
def comparing(
    request: pytest.FixtureRequest, spark, folder: str
) -> Iterator[dict[str, Future]]:
    """Run the comparisons for a class's selected tests concurrently, since each uses only one core on small tables."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(compare, spark, name, folder) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_samples(request: pytest.FixtureRequest, spark) -> Iterator[dict[str, Future]]:
    with guarded_writes(spark), comparing(
        request, spark, sample_folder("sf0.01")
    ) as comparisons:
        yield comparisons


@pytest.fixture(scope="class")
def on_odd_tables(
    request: pytest.FixtureRequest, spark, odd_folder: str
) -> Iterator[dict[str, Future]]:
    # Some edge-case timestamps fall in this time zone's spring DST gap.
    timezone_override = session_settings(
        spark, {"spark.sql.session.timeZone": "Europe/Berlin"}
    )
    with timezone_override, large_data_paths(spark), comparing(
        request, spark, odd_folder
    ) as comparisons:
        yield comparisons


@pytest.fixture(scope="class")
def on_empty_tables(
    request: pytest.FixtureRequest, spark, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    with comparing(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as comparisons:
        yield comparisons


def test_plan_guard_detects_cross_join_on_write(spark, tmp_path):
    with guarded_writes(spark), pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, on_samples, name):
        on_samples[name].result()


class TestOddTablesOnThePathsForLargeData:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, on_odd_tables, name):
        on_odd_tables[name].result()


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql_or_rejects_empty_increment(
        self, on_empty_tables, name
    ):
        with (
            pytest.raises(EmptyDelivery)
            if name.startswith("daily_increment")
            else nullcontext()
        ):
            on_empty_tables[name].result()
