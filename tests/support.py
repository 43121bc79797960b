"""Test helpers for comparing results with DuckDB and building small synthetic tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators import skew
from tallyhouse.schemas import CALENDAR, Table
from tallyhouse.sources.dataset import (
    ACTIVITY_LOG,
    CSV_LINES,
    ORDER_EXPORT,
    ORDER_INCREMENTS,
    PRICE_LOG,
    RESEARCH_LOG,
    STORED_MART,
)

INPUT_TABLES = (
    ORDER_EXPORT,
    ORDER_INCREMENTS,
    ACTIVITY_LOG,
    RESEARCH_LOG,
    PRICE_LOG,
    CSV_LINES,
    *STORED_MART,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force cluster-scale code paths by disabling auto-broadcast and lowering the partition size and skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with patch.multiple(skew, MIN_HOT_ROWS=2, HARMLESS_ROWS=0), session_settings(
        spark, settings
    ):
        yield


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def query_sql(folder: str, sql: str) -> list[tuple]:
    return connect(folder).execute(sql).fetchall()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only the given column expressions, as tuples sorted with nulls first."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    if len(actual) == len(expected) and all(map(_is_close, actual, expected)):
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}; {extra.total()} extra, such as {list(extra)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` matches the result of `sql`. If the SQL omits the fact table's `id`, ids need only be unique and non-null."""
    cursor = connect(folder).execute(sql)
    columns = [column[0] for column in cursor.description]
    assert set(df.columns) - {"id"} == set(columns) - {"id"}
    rows = df.collect()
    if "id" in df.columns:
        assert len({row.id for row in rows} - {None}) == len(rows)
    column_indices = [df.columns.index(column) for column in columns]
    assert_same_rows(
        [[row[index] for index in column_indices] for row in rows], cursor.fetchall()
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    columns = dict(column.replace("`", "").split(" ") for column in schema.split(", "))
    return create_literal_df(spark, columns, rows)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `folder`. The calendar defaults to 2024-2026; other unspecified tables are empty.

    Dates, timestamps and amounts may be passed as strings. Row numbers and ids default to the 1-based row index.
    """
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault(
        CALENDAR.name, build_calendar_rows(date(2024, 1, 1), date(2026, 12, 31))
    )
    for table in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    numbered_rows = [
        {"row_no": index, "line_id": index, "id": index, **row}
        for index, row in enumerate(rows, start=1)
    ]
    columns = {
        name: pa.array(
            [_parse_value(row.get(name), data_type) for row in numbered_rows],
            _ARROW_TYPES[data_type],
        )
        for name, data_type in table.columns.items()
    }
    return pa.table(columns)


def build_calendar_rows(start_date: date, end_date: date) -> list[dict]:
    return [
        {
            "date_id": int(f"{day:%Y%m%d}"),
            "date_actual": day,
            "week_of_year": day.isocalendar().week,
            "first_day_of_week": date.fromordinal(day.toordinal() - day.weekday()),
            "last_day_of_week": date.fromordinal(day.toordinal() - day.weekday() + 6),
            "year_actual": day.year,
        }
        for day in map(
            date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
        )
    ]


def order(
    uniq_id: str | None, date_time: str | None = "2025-12-30 10:00:00", **changes
) -> dict:
    """Build a valid order with synthetic names. `batch_date` defaults to the order date."""
    return {
        "uniq_id": uniq_id,
        "date_time": date_time,
        "batch_date": (date_time or "2025-12-30")[:10],
        "city_id": 1,
        "city_name": "Northam",
        "customer_id": 1,
        "first_name": "Alder",
        "last_name": "Brook",
        "item_id": 1,
        "item_name": "kettle",
        "quantity": 1,
        "payment_amount": "10.00",
        "status": "shipped",
        **changes,
    }


def sale(
    date_id: int,
    item_id: int = 1,
    customer_id: int = 1,
    amount: str | None = "10.00",
    **changes,
) -> dict:
    key = {
        "date_id": date_id,
        "item_id": item_id,
        "customer_id": customer_id,
        "city_id": 1,
    }
    return {**key, "quantity": 1, "payment_amount": amount, **changes}


def action(uniq_id: str | None, date_time: str | None, **changes) -> dict:
    return {
        "uniq_id": uniq_id,
        "date_time": date_time,
        "customer_id": 1,
        "action_id": 1,
        "quantity": 1,
        **changes,
    }


def _parse_value(value, data_type: str):
    if not isinstance(value, str) or data_type == "string":
        return value
    return {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        data_type, Decimal
    )(value)


def _sort_rows(rows: list) -> list[tuple]:
    hashable_rows = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]
    return sorted(
        hashable_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(left: tuple, right: tuple) -> bool:
    return left == right or all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9)
        )
        for a, b in zip(left, right, strict=True)
    )
