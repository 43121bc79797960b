"""Test the retention mart's business rules, several of which are counterintuitive, on hand-written sales."""

from __future__ import annotations

from datetime import date

from tallyhouse.jobs.mart import create_working_copy
from tallyhouse.jobs.retention import RetentionReport, backfill_retention, run_retention
from tallyhouse.schemas import RETENTION
from tallyhouse.sources.dataset import Dataset
from tests.support import sale, collect_sorted_tuples, write_tables

MONDAY, TUESDAY = 20241230, 20241231
NEW_YEAR_WEEK = "30.12.2024 - 05.01.2025", 1


def compute_retention_metrics(
    spark, tmp_path, warehouse, sales: list[dict], *columns: str
) -> list[tuple]:
    run_retention(
        warehouse,
        date(2024, 12, 31),
        mart=Dataset(spark, write_tables(tmp_path, f_sales=sales)),
    )
    return collect_sorted_tuples(warehouse.read(RETENTION), *columns)


def test_counts_all_run_date_customers_as_new_and_ignores_other_dates(
    spark, tmp_path, warehouse
):
    sales = [sale(MONDAY), sale(TUESDAY, quantity=3), sale(20250101, customer_id=2)]
    assert compute_retention_metrics(spark, tmp_path, warehouse, sales) == [
        (*NEW_YEAR_WEEK, 1, 1, 0, 0, 30, None, 0)
    ]


def test_returning_customers_have_exactly_two_sales_across_all_items(
    spark, tmp_path, warehouse
):
    single_sale = [sale(TUESDAY, 1, 1)]
    two_items = [sale(TUESDAY, 1, 2, "20.00"), sale(TUESDAY, 2, 2, "-5.00")]
    one_item_twice = [
        sale(TUESDAY, 1, 3, "100.00"),
        sale(TUESDAY, 1, 3, None, city_id=2),
    ]
    three_refunds = [sale(TUESDAY, item, 4, "-1.00") for item in (1, 2, 3)]
    assert [
        row[2:]
        for row in compute_retention_metrics(
            spark,
            tmp_path,
            warehouse,
            single_sale + two_items + one_item_twice + three_refunds,
        )
    ] == [
        (1, 4, 2, 1, 129, 120, 1),
        (2, 2, 1, 2, -6, -5, 2),
        (3, 1, 0, 1, -1, None, 1),
    ]


def test_revenue_rounds_half_away_from_zero_and_is_null_when_all_amounts_are_null(
    spark, tmp_path, warehouse
):
    sales = [
        sale(TUESDAY, item, item, amount)
        for item, amount in enumerate(["2.50", "-2.50", "2.49", "0.00", None])
    ]
    revenue = compute_retention_metrics(
        spark, tmp_path, warehouse, sales, "item_id", "new_customers_revenue"
    )
    assert revenue == [(0, 3), (1, -3), (2, 2), (3, 0), (4, None)]


def test_writes_only_tuesdays_by_default_and_later_run_upserts_by_item(spark, tmp_path):
    sales = [sale(MONDAY, 1), sale(MONDAY, 2), sale(TUESDAY, 2, amount="7.00")]
    warehouse = create_working_copy(
        spark, write_tables(tmp_path, f_sales=sales, d_item=[{"item_id": 1}])
    )
    assert run_retention(
        warehouse, date(2024, 12, 30)
    ) == RetentionReport() and not warehouse.partitions(RETENTION)

    assert run_retention(
        warehouse, date(2024, 12, 30), weekday=None
    ) == RetentionReport(rows=2, unknown_items=1)
    for _ in range(2):
        run_retention(warehouse, date(2024, 12, 31))
        revenues = collect_sorted_tuples(
            warehouse.read(RETENTION),
            "item_id",
            "new_customers_revenue",
            "returning_customers_revenue",
        )
        assert revenues == [(1, 10, 10), (2, 7, None)]


def test_backfill_distinguishes_same_week_number_across_years(spark, tmp_path):
    warehouse = create_working_copy(
        spark,
        write_tables(tmp_path, f_sales=[sale(20240102), sale(MONDAY), sale(TUESDAY)]),
    )
    backfill_retention(warehouse)
    weeks = collect_sorted_tuples(
        warehouse.read(RETENTION),
        "period_name",
        "period_id",
        "returning_customers_count",
    )
    assert weeks == [("01.01.2024 - 07.01.2024", 1, 0), (*NEW_YEAR_WEEK, 0)]
