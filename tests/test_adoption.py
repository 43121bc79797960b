"""Tests for loading into existing tables written by another tool."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tallyhouse.errors import ConstraintViolation, UnusableTable
from tallyhouse.jobs.loads import LoadOptions, run_increment
from tallyhouse.jobs.mart import check_mart, create_working_copy
from tallyhouse.schemas import CALENDAR, ORDERS, RETENTION, SALES, Table, to_ddl
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse
from tests.support import create_df, order, sale, collect_sorted_tuples, write_tables

TUESDAY = date(2025, 12, 30)
ORDERS_ONLY = LoadOptions(side_feeds=(), retries=0)
PRIOR_YEAR_RETENTION_ROW = ("30.12.2024 - 05.01.2025", 1, 1, 9, 0, 0, 90, None, 0)


@pytest.fixture
def folder(tmp_path) -> str:
    orders = [order("replaces", payment_amount="3.00"), order("adds", city_id=2)]
    return write_tables(
        tmp_path, f_sales=[sale(20241231), sale(20251230)], user_order_log_inc=orders
    )


@pytest.fixture
def mart(spark, folder) -> Warehouse:
    return Warehouse(spark, create_working_copy(spark, folder, [CALENDAR]).root)


def save(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *partition_columns: str,
    in_catalog: bool = True,
) -> None:
    writer = df.write.partitionBy(*partition_columns)
    location = table.location(warehouse.root)
    if in_catalog:
        writer.saveAsTable(
            warehouse.catalog.name(table),
            path=location,
            partitionOverwriteMode="static",
        )
    else:
        writer.parquet(location)


@pytest.mark.parametrize("in_catalog", [True, False])
@pytest.mark.parametrize(
    ("sales_by", "retention_by"),
    [([], []), (["date_id"], ["period_id"]), (["city_id"], [])],
)
def test_incremental_load_preserves_unrelated_rows_and_columns(
    spark, folder, mart, sales_by, retention_by, in_catalog
):
    sales_with_note_df = (
        Dataset(spark, folder).read(SALES).selectExpr("'theirs' AS note", "*")
    )
    save(mart, SALES, sales_with_note_df, *sales_by, in_catalog=in_catalog)
    save(
        mart,
        RETENTION,
        create_df(spark, to_ddl(RETENTION.columns), [PRIOR_YEAR_RETENTION_ROW]),
        *retention_by,
        in_catalog=in_catalog,
    )

    run_increment(mart, folder, TUESDAY, options=ORDERS_ONLY)

    sales_df, retention_df = (
        spark.table(mart.catalog.name(table)) for table in (SALES, RETENTION)
    )
    assert collect_sorted_tuples(
        sales_df, "least(id, 3)", "date_id", "city_id", "payment_amount", "note"
    ) == [
        (1, 20241231, 1, 10, "theirs"),
        (2, 20251230, 1, 3, "theirs"),
        (3, 20251230, 2, 10, None),
    ]
    current_week_row = ("29.12.2025 - 04.01.2026", 1, 1, 1, 1, 0, 13, 13, 0)
    assert collect_sorted_tuples(retention_df, *RETENTION.columns) == [
        current_week_row,
        PRIOR_YEAR_RETENTION_ROW,
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, mart.root).read(SALES, [20241231]), "id"
    ) == [(1,)]


def test_unpartitioned_fact_table_recovers_from_interrupted_overwrite(
    spark, folder, mart, monkeypatch
):
    def truncate_sales_and_fail(table, rows, *args, **kwargs):
        Warehouse._overwrite(
            mart, table, None if str(table) == str(SALES) else rows, *args, **kwargs
        )
        if str(table) == str(SALES):
            raise OSError("stopped")

    save(mart, SALES, Dataset(spark, folder).read(SALES))
    monkeypatch.setattr(mart, "_overwrite", truncate_sales_and_fail)
    with pytest.raises(OSError):
        run_increment(mart, folder, TUESDAY, options=ORDERS_ONLY)
    restarted_mart = Warehouse(spark, mart.root)
    run_increment(restarted_mart, folder, TUESDAY, options=ORDERS_ONLY)
    assert collect_sorted_tuples(
        restarted_mart.read(SALES), "date_id", "payment_amount"
    ) == [(20241231, 10), (20251230, 3), (20251230, 10)]
    check_mart(restarted_mart)


def test_rejects_duplicate_fact_keys_before_writing(spark, folder, mart):
    sales_df = Dataset(spark, folder).read(SALES)
    save(mart, SALES, sales_df.union(sales_df))
    with pytest.raises(ConstraintViolation, match="repeated key"):
        run_increment(mart, folder, TUESDAY)
    assert mart.read(SALES).count() == 4 and not mart.has_files(ORDERS.staging)


@pytest.mark.parametrize("in_catalog", [True, False])
def test_rejects_unsupported_partition_layout(spark, folder, mart, in_catalog):
    save(
        mart,
        SALES,
        Dataset(spark, folder).read(SALES),
        "date_id",
        "city_id",
        in_catalog=in_catalog,
    )
    with pytest.raises(UnusableTable):
        run_increment(mart, folder, TUESDAY)
    assert mart.read(SALES).count() == 2 and not mart.has_files(ORDERS.staging)


@pytest.mark.parametrize("in_catalog", [True, False])
def test_adds_status_column_to_unpartitioned_orders_and_preserves_rows(
    spark, warehouse, in_catalog
):
    spark.sql(
        f"CREATE SCHEMA {warehouse.catalog.name(ORDERS.staging).partition('.')[0]}"
    )
    save(
        warehouse,
        ORDERS.staging,
        create_df(spark, "uniq_id string", [("old",)]),
        in_catalog=in_catalog,
    )
    warehouse.set_up().append(
        ORDERS.staging,
        create_df(spark, "status string, uniq_id string", [("refunded", "new")]),
    )
    for df in (
        warehouse.read(ORDERS.staging),
        spark.table(warehouse.catalog.name(ORDERS.staging)),
    ):
        assert collect_sorted_tuples(df, "uniq_id", "status") == [
            ("new", "refunded"),
            ("old", None),
        ]
