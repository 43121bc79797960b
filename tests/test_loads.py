"""Tests for load jobs on hand-written deliveries: business rules, idempotency and failure handling."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.errors import BatchRefused, ConstraintViolation, EmptyDelivery, Stopped
from tallyhouse.jobs import queries
from tallyhouse.jobs.backfill import last_week, run_backfill
from tallyhouse.jobs.late_orders import RELOAD, reload_missed_orders
from tallyhouse.jobs.loads import LoadOptions, run_full_load, run_increment
from tallyhouse.jobs.mart import (
    DimensionInserts,
    check_mart,
    extend_calendar,
    load_dimension,
    load_sales,
    create_working_copy,
)
from tallyhouse.jobs.staging import StagingReport, stage_feed
from tallyhouse.plans.dimensions import CUSTOMER
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    CITIES,
    CORE_TABLES,
    CUSTOMERS,
    FEEDS,
    INCREMENT,
    ITEMS,
    LOAD_LOG,
    ORDERS,
    PRICES,
    RESEARCH,
    RETENTION,
    SALES,
    SKIPPED_SALES,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse
from tests.support import action, order, sale, collect_sorted_tuples, write_tables

MONDAY = date(2025, 12, 29)
TUESDAY = date(2025, 12, 30)
WEDNESDAY = date(2025, 12, 31)
ORDERS_ONLY = LoadOptions(side_feeds=(), retry_delay=0)

STORED_MART = {
    "d_city": [{"city_id": 1, "city_name": "Old Northam"}],
    "d_customer": [
        {"customer_id": 1, "first_name": "Old", "last_name": "Name", "city_id": 1}
    ],
    "d_item": [{"item_id": 1, "item_name": None}],
    "f_sales": [sale(20251230, id=40), sale(20251228, id=70)],
}


def snapshot_tables(
    warehouse: Warehouse,
    tables=(*CORE_TABLES, ORDERS.quarantine, SKIPPED_SALES),
    drop="",
) -> dict:
    return {
        str(table): collect_sorted_tuples(warehouse.read(table).drop(drop))
        for table in tables
    }


def test_incremental_load_end_to_end(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        **STORED_MART,
        user_order_log_inc=[
            order("loses", quantity=9),
            order("wins", quantity=None, payment_amount="3.00"),
            order("wins", payment_amount="99.00"),
            order("broken first", city_id=None),
            order("broken first", item_id=9),
            order(None, item_id=9),
            order("long", item_id=9, status="s" * 16),
            order("refund", customer_id=2, item_id=2, city_id=5, status="refunded"),
            order("no status", customer_id=2, city_id=7, city_name="East", status=None),
            order(
                "respelled",
                customer_id=2,
                item_id=2,
                city_id=7,
                city_name="east",
                last_name="x",
                status="Refunded",
            ),
            order(
                "late", "2025-12-28 10:00:00", batch_date="2025-12-30", customer_id=3
            ),
            order(
                "other batch", "2025-12-30 11:00:00", batch_date="2025-12-31", item_id=8
            ),
        ],
        user_activity_log=[
            action("a", None, batch_date="2025-12-30"),
            action("of the export", None),
        ],
        price_log=[{"name": "kettle", "price": 10}],
    )
    warehouse = create_working_copy(spark, folder)
    other_partition_files = warehouse.read(SALES, [20251228]).inputFiles()
    report = run_increment(warehouse, folder, TUESDAY)

    assert collect_sorted_tuples(
        warehouse.read(ORDERS.quarantine), "row_no", "reason"
    ) == [
        (3, "repeated"),
        (4, "null_city_id"),
        (5, "repeated"),
        (6, "null_uniq_id"),
        (7, "too_long_status"),
    ]
    assert collect_sorted_tuples(warehouse.read(SKIPPED_SALES), "row_no", "reason") == [
        (1, "superseded"),
        (11, "other_day"),
    ]
    assert collect_sorted_tuples(warehouse.read(ACTIVITY.staging), "uniq_id") == [
        ("a",)
    ]
    assert warehouse.read(PRICES.staging).isEmpty()
    assert collect_sorted_tuples(warehouse.read(CITIES)) == [
        (1, "Old Northam"),
        (5, "Northam"),
        (7, "East"),
        (7, "east"),
    ]
    expected_customers = [
        (1, "Old", "Name", 1),
        (2, "Alder", "Brook", 7),
        (3, "Alder", "Brook", 1),
    ]
    assert collect_sorted_tuples(warehouse.read(CUSTOMERS)) == expected_customers
    assert collect_sorted_tuples(warehouse.read(ITEMS)) == [(1, None), (2, "kettle")]
    assert collect_sorted_tuples(
        warehouse.read(SALES, [20251230]),
        "least(id, 71)",
        "item_id",
        "quantity",
        "int(payment_amount)",
    ) == [
        (40, 1, None, 3),
        (71, 1, 1, 10),
        (71, 2, 1, -10),
        (71, 2, 1, 10),
    ]
    assert warehouse.read(SALES, [20251228]).inputFiles() == other_partition_files
    assert report.staging[ORDERS.name] == StagingReport(
        staged=6, quarantined=5, business_dates={TUESDAY}
    )
    assert report.sales == {"loaded": 4, "superseded": 1, "other_day": 1}
    assert report.dimensions["customer"] == DimensionInserts(rows=2, disputed=1)
    assert collect_sorted_tuples(
        warehouse.read(CUSTOMER.arrivals).filter("is_disputed"), "customer_id"
    ) == [(2,)]
    assert report.retention.rows == 2
    check_mart(warehouse)

    first_run_snapshot = snapshot_tables(warehouse)
    assert (
        run_increment(warehouse, folder, TUESDAY).dimensions["customer"]
        == DimensionInserts()
    )
    assert snapshot_tables(warehouse) == first_run_snapshot


def test_full_load_marks_orders_shipped_and_loads_by_order_date(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        user_order_log=[
            order("a", "2025-03-04 23:59:59"),
            order("b", "2025-03-05"),
            order("c", "1970-01-01"),
        ],
        customer_research=[
            {"geo_id": 1},
            {"geo_id": 1},
            {"geo_id": 2, "batch_date": "2025-12-30"},
        ],
        price_log=[{"name": "kettle", "price": 10}, {"name": "k" * 101, "price": 10}],
    )
    warehouse = create_working_copy(spark, folder)
    report = run_full_load(warehouse, folder)
    assert (
        collect_sorted_tuples(warehouse.read(ORDERS.staging), "status")
        == [("shipped",)] * 3
    )
    sales = collect_sorted_tuples(warehouse.read(SALES), "date_id", "payment_amount")
    assert sales == [(20250304, Decimal(10)), (20250305, Decimal(10))]
    assert collect_sorted_tuples(warehouse.read(RESEARCH.staging), "geo_id") == [
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(warehouse.read(PRICES.quarantine), "reason") == [
        ("too_long_name",)
    ]
    assert report.sales["no_calendar_day"] == 1 and warehouse.read(RETENTION).isEmpty()

    orders_df = Dataset(spark, folder).rows(ORDERS)
    assert (
        extend_calendar(warehouse, orders_df).count() == 7
        and extend_calendar(warehouse, orders_df).isEmpty()
    )
    assert run_full_load(warehouse, folder, options=ORDERS_ONLY).sales == {"loaded": 3}
    assert warehouse.read(SKIPPED_SALES).isEmpty()
    check_mart(warehouse)


def test_corrected_delivery_overwrites_only_its_own_staged_rows(spark, tmp_path):
    orders = [order("monday", "2025-12-29"), order("good"), order("bad", item_id=None)]
    original_folder = write_tables(
        tmp_path / "first", user_order_log_inc=orders, user_activity_log=orders
    )
    warehouse = create_working_copy(spark, original_folder, [CALENDAR])
    run_backfill(warehouse, original_folder, MONDAY, TUESDAY, days_per_run=2)
    corrected_folder = write_tables(
        tmp_path / "second", user_order_log_inc=[order("bad")]
    )
    run_increment(
        warehouse, corrected_folder, TUESDAY, options=LoadOptions(keep_staging=True)
    )
    assert collect_sorted_tuples(warehouse.read(ORDERS.staging), "uniq_id") == [
        ("bad",),
        ("monday",),
    ]
    assert collect_sorted_tuples(warehouse.read(ACTIVITY.staging), "uniq_id") == [
        ("monday",)
    ]
    assert warehouse.read(ORDERS.quarantine).isEmpty()


def test_staging_retains_only_latest_delivery(spark, tmp_path):
    export_tables = {
        "user_activity_log": [action("a", None)],
        "price_log": [{"name": "kettle", "price": 10}],
    }
    folder = write_tables(
        tmp_path,
        user_order_log=[order("old")],
        user_order_log_inc=[order("new")],
        **export_tables,
    )
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    run_full_load(warehouse, folder)
    assert [warehouse.read(feed.staging).count() for feed in FEEDS] == [1, 1, 0, 1]
    run_increment(warehouse, folder, TUESDAY)
    assert [
        spark.table(warehouse.catalog.name(feed.staging)).count() for feed in FEEDS
    ] == [1, 0, 0, 0]
    assert collect_sorted_tuples(warehouse.read(ORDERS.staging), "uniq_id") == [
        ("new",)
    ]
    with pytest.raises(EmptyDelivery):
        run_increment(warehouse, folder, WEDNESDAY)
    assert (
        warehouse.read(ORDERS.staging).isEmpty() and warehouse.read(SALES).count() == 1
    )


def test_reload_assigns_one_outcome_per_missed_order_and_retries_only_unresolved(
    spark, tmp_path
):
    order_dates = {
        "taken": "2025-12-28",
        "loses": "2025-12-27",
        "wins": "2025-12-27",
        "ancient": "1970-01-01",
    }
    orders = [
        order(uniq_id, day, batch_date="2025-12-29")
        for uniq_id, day in {**order_dates, "early": "2025-12-30"}.items()
    ]
    folder = write_tables(
        tmp_path, **STORED_MART, user_order_log_inc=[*orders, order("early")]
    )
    warehouse = create_working_copy(spark, folder)
    run_backfill(warehouse, folder, MONDAY, TUESDAY, ORDERS_ONLY)

    def get_quarantined_rows() -> list[tuple]:
        return collect_sorted_tuples(
            warehouse.read(SKIPPED_SALES, [RELOAD]), "row_no", "reason"
        )

    assert reload_missed_orders(warehouse) == {
        "key_taken": 1,
        "superseded": 1,
        "loaded": 1,
        "no_calendar_day": 1,
    }
    assert reload_missed_orders(warehouse) == {"no_calendar_day": 1}
    assert get_quarantined_rows() == [
        (1, "key_taken"),
        (2, "superseded"),
        (4, "no_calendar_day"),
    ]
    extend_calendar(warehouse, Dataset(spark, folder).rows(ORDERS))
    assert reload_missed_orders(warehouse) == {"loaded": 1}
    assert get_quarantined_rows() == [(1, "key_taken"), (2, "superseded")]
    assert collect_sorted_tuples(warehouse.read(SALES), "date_id") == [
        (19700101,),
        (20251227,),
        (20251228,),
        (20251230,),
    ]


def test_tied_orders_with_same_sales_key_raise_constraint_violation(spark, tmp_path):
    folder = write_tables(
        tmp_path, user_order_log_inc=[order("a", row_no=1), order("b", row_no=1)]
    )
    with pytest.raises(ConstraintViolation, match="repeated key"):
        run_increment(
            create_working_copy(spark, folder, [CALENDAR]),
            folder,
            TUESDAY,
            options=ORDERS_ONLY,
        )


def test_backfill_resume_query_writes_nothing_past_stop_and_logs_per_date(
    spark, tmp_path, monkeypatch
):
    days = [MONDAY, TUESDAY, WEDNESDAY]
    folder = write_tables(
        tmp_path,
        user_order_log_inc=[
            order(str(day), str(day), customer_id=day.day) for day in days
        ],
    )
    states = []

    def run_backfill_and_record_state(warehouse: Warehouse, *args, **kwargs) -> None:
        try:
            run_backfill(warehouse, *args, **kwargs)
        finally:
            log_files = warehouse.read(LOAD_LOG).inputFiles()
            states.append(
                (
                    collect_sorted_tuples(warehouse.read(CUSTOMERS), "customer_id"),
                    len(log_files),
                )
            )

    monkeypatch.setattr(queries, "run_backfill", run_backfill_and_record_state)
    queries.backfill_resume_after_stop(spark, folder, MONDAY, WEDNESDAY)
    assert states == [([(29,), (30,)], 1), ([(29,), (30,), (31,)], 3)]


def test_empty_and_rejected_increments_leave_tables_unchanged(spark, tmp_path):
    orders = [
        order("clean", "2025-12-29"),
        order("clean", "2025-12-29"),
        order("a"),
        order("same key"),
    ]
    folder = write_tables(tmp_path, **STORED_MART, user_order_log_inc=orders)
    warehouse = create_working_copy(spark, folder)
    strict_options = LoadOptions(strict=True, side_feeds=())
    initial_snapshot = snapshot_tables(warehouse)
    with pytest.raises(EmptyDelivery):
        run_increment(warehouse, folder, WEDNESDAY)
    with pytest.raises(BatchRefused, match="2025-12-30: 1 key_conflicts"):
        run_increment(warehouse, folder, TUESDAY, options=strict_options)
    assert snapshot_tables(warehouse) == initial_snapshot

    outcomes = run_backfill(
        warehouse, folder, MONDAY, WEDNESDAY, strict_options, days_per_run=3
    )
    assert [outcome.error for outcome in outcomes] == [
        None,
        "BatchRefused",
        "EmptyDelivery",
    ]


def test_load_sales_rejects_unknown_dimension_keys(spark, tmp_path):
    folder = write_tables(
        tmp_path, **STORED_MART, user_order_log_inc=[order("a", customer_id=5)]
    )
    warehouse = create_working_copy(spark, folder)
    staged_batch, _ = stage_feed(warehouse, ORDERS, Dataset(spark, folder).rows(ORDERS))
    with pytest.raises(
        ConstraintViolation, match="unknown customer_id in f_sales: 1, such as 5"
    ):
        load_sales(
            warehouse, staged_batch.read(warehouse, ORDERS.staging), staged_batch
        )
    assert collect_sorted_tuples(warehouse.read(SALES), "id") == [(40,), (70,)]


def test_check_mart_reports_all_constraint_violations(spark, tmp_path):
    sales = [
        sale(20251230, id=1),
        sale(20251230, id=1),
        sale(19990101, 2, 2),
        sale(20251229, city_id=None),
    ]
    folder = write_tables(
        tmp_path,
        **{**STORED_MART, "f_sales": sales, "d_item": STORED_MART["d_item"] * 2},
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        check_mart(create_working_copy(spark, folder))
    assert [
        violation.partition(":")[0] for violation in str(exc_info.value).split("; ")
    ] == [
        "null key (date_id, item_id, customer_id, city_id) in f_sales",
        "repeated key (date_id, item_id, customer_id, city_id) in f_sales",
        "repeated key (id) in f_sales",
        "repeated key (item_id) in d_item",
        "unknown customer_id in f_sales",
        "unknown date_id in f_sales",
        "unknown item_id in f_sales",
    ]


def test_dimension_load_is_idempotent_after_partial_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    orders_df = Dataset(
        spark, write_tables(tmp_path, user_order_log_inc=[order("a")])
    ).rows(ORDERS, INCREMENT)

    def fail_on_dimension_append(table, *args):
        if table is CUSTOMERS:
            raise OSError("stopped")
        Warehouse.append(warehouse, table, *args)

    monkeypatch.setattr(warehouse, "append", fail_on_dimension_append)
    with pytest.raises(OSError):
        load_dimension(warehouse, CUSTOMER, orders_df)
    restarted_warehouse = Warehouse(spark, warehouse.root)
    assert [
        load_dimension(restarted_warehouse, CUSTOMER, orders_df).rows for _ in range(2)
    ] == [1, 0]
    assert (
        restarted_warehouse.read(CUSTOMERS).count()
        == restarted_warehouse.read(CUSTOMER.arrivals).count()
        == 1
    )


@pytest.mark.parametrize(("failures", "loaded"), [(2, True), (3, False)])
def test_failed_step_is_retried_at_most_twice(spark, tmp_path, failures, loaded):
    folder = write_tables(tmp_path, user_order_log_inc=[order("a", "2025-12-29")])
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    attempts = []

    def inject_transient_failure(step: str, report) -> None:
        attempts.append(step)
        if step == "dimensions" and attempts.count(step) <= failures:
            raise OSError("no answer")

    with nullcontext() if loaded else pytest.raises(OSError):
        run_increment(
            warehouse,
            folder,
            MONDAY,
            options=replace(ORDERS_ONLY, before_step=inject_transient_failure),
        )
    assert attempts.count("staging") == 1 and attempts.count("dimensions") == 3
    assert warehouse.read(SALES).isEmpty() != loaded


def test_last_week_ends_yesterday():
    assert last_week(date(2026, 1, 5)) == (date(2025, 12, 29), date(2026, 1, 4))


MART_TABLES = (
    CITIES,
    CUSTOMERS,
    ITEMS,
    SALES,
    RETENTION,
    ORDERS.staging,
    ORDERS.quarantine,
    SKIPPED_SALES,
)
DATE_RANGE = date(2025, 12, 28), TUESDAY


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_folder) -> dict:
    warehouse = create_working_copy(spark, odd_folder)
    outcomes = run_backfill(warehouse, odd_folder, *DATE_RANGE, ORDERS_ONLY)
    assert [(outcome.business_date.day, outcome.outcome) for outcome in outcomes] == [
        (28, "failed"),
        (29, "loaded"),
        (30, "loaded"),
    ]
    return snapshot_tables(warehouse, MART_TABLES, drop="id")


def test_batched_backfill_matches_daily_backfill(spark, odd_folder, uninterrupted):
    warehouse = create_working_copy(spark, odd_folder)
    run_backfill(warehouse, odd_folder, *DATE_RANGE, ORDERS_ONLY, days_per_run=3)
    assert warehouse.partitions(ORDERS.staging) == {str(MONDAY), str(TUESDAY)}
    latest_staging_snapshot = {
        str(ORDERS.staging): collect_sorted_tuples(
            warehouse.read(ORDERS.staging, [TUESDAY])
        )
    }
    assert (
        snapshot_tables(warehouse, MART_TABLES, drop="id") | latest_staging_snapshot
        == uninterrupted
    )


@pytest.mark.parametrize("stop_before", ["dimensions", "sales", "retention"])
def test_resumed_backfill_skips_completed_dates_and_matches_uninterrupted_run(
    spark, odd_folder, uninterrupted, stop_before
):
    def interrupt_job(step: str, report) -> None:
        if step == stop_before and TUESDAY in report.business_dates():
            raise Stopped

    warehouse = create_working_copy(spark, odd_folder)
    with pytest.raises(Stopped):
        run_backfill(
            warehouse,
            odd_folder,
            *DATE_RANGE,
            replace(ORDERS_ONLY, before_step=interrupt_job),
        )
    restarted_warehouse = Warehouse(
        spark, warehouse.root, prefix=f"after_{stop_before}_"
    )
    outcomes = run_backfill(restarted_warehouse, odd_folder, *DATE_RANGE, ORDERS_ONLY)
    assert [outcome.business_date.day for outcome in outcomes] == [28, 30]
    assert snapshot_tables(restarted_warehouse, MART_TABLES, drop="id") == uninterrupted
    assert collect_sorted_tuples(
        restarted_warehouse.read(SALES), "count(*) - count(DISTINCT id)"
    ) == [(0,)]
