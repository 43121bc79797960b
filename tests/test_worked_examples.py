"""Tests for jobs, audits and reports on small inputs, with expected results calculated by hand, not by their SQL."""

from __future__ import annotations

from datetime import date
from functools import partial

from tallyhouse.jobs import queries as jobs
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tests.support import order, sale, collect_sorted_tuples, write_tables

TUESDAY = date(2025, 12, 30)
make_tuesday_order = partial(order, batch_date=str(TUESDAY))


def test_customer_history_adds_version_on_return_to_previous_city(spark, tmp_path):
    order_specs = [
        ("a", 1, 1),
        ("b", 2, 1),
        ("outvoted", 3, 9),
        ("c", 3, None),
        ("a", 4, 8),
        ("d", 5, 1),
    ]
    orders = [
        order(uniq_id, f"2025-06-0{day}", city_id=city_id)
        for uniq_id, day, city_id in order_specs
    ]
    history_df = jobs.customer_history(
        spark, write_tables(tmp_path, user_order_log=orders)
    )
    versions = collect_sorted_tuples(
        history_df, "version", "city_id", "day(valid_from)", "day(valid_to)"
    )
    assert versions == [(1, 1, 1, 3), (2, None, 3, 5), (3, 1, 5, None)]


def test_f_sales_netted_sums_orders_and_subtracts_refunds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_order_log=[order("a", quantity=3), order("b", quantity=None)],
        user_order_log_inc=[
            order("a", quantity=50),
            order("c", quantity=2, payment_amount="4.00", status="refunded"),
        ],
    )
    assert collect_sorted_tuples(jobs.f_sales_netted(spark, data_dir)) == [
        (20251230, 1, 1, 1, 3, 1, 1, 22)
    ]


def test_late_order_recovery_returns_only_orders_without_valid_same_day_record(
    spark, tmp_path
):
    orders = [
        make_tuesday_order("late", "2025-12-27", status="refunded"),
        make_tuesday_order("resent", "2025-12-31"),
        order("resent", "2025-12-31"),
        make_tuesday_order("ahead", "2025-12-31"),
        order("ahead", "2025-12-31", item_id=None),
    ]
    recovered_df = jobs.late_order_recovery(
        spark, write_tables(tmp_path, user_order_log_inc=orders)
    )
    actual = collect_sorted_tuples(
        recovered_df, "uniq_id", "days_late", "date_id", "payment_amount"
    )
    assert actual == [("ahead", -1, 20251231, 10), ("late", 3, 20251227, -10)]


def test_load_reconciliation_counts_each_row_in_exactly_one_category(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_order_log=[order("a"), order("ancient", "1970-01-01")],
        user_order_log_inc=[
            *map(order, ["a", "a", None, None, "b"]),
            make_tuesday_order("c", "2025-12-29"),
        ],
    )
    columns = (
        "batch_date",
        "delivered",
        "repeated",
        "invalid",
        "other_day",
        "no_calendar_day",
        "superseded",
        "loaded",
    )
    counts = collect_sorted_tuples(
        quality.load_reconciliation(spark, data_dir), *columns
    )
    assert counts == [(None, 2, 0, 0, 0, 1, 0, 1), (TUESDAY, 6, 1, 2, 1, 0, 1, 1)]


def test_change_set_uses_null_safe_equality(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        f_sales=[
            sale(20251230, 1, quantity=None),
            sale(20251230, 2),
            sale(20251229, 3),
        ],
        user_order_log_inc=[
            order("a", quantity=None),
            order("b", item_id=2, status="refunded"),
            order("c", item_id=3),
        ],
    )
    changes = collect_sorted_tuples(
        quality.f_sales_change_set(spark, data_dir),
        "item_id",
        "action",
        "stored_id",
        "new_amount",
    )
    assert changes == [
        (1, "unchanged", 1, 10),
        (2, "update", 2, -10),
        (3, "insert", None, 10),
    ]


def test_retention_week_is_not_split_at_year_boundary(spark, tmp_path):
    sales = [
        sale(20241229),
        sale(20241231),
        sale(20250105, 2, amount="-4.00"),
        sale(20250101, 1, 2, "7.00"),
    ]
    assert collect_sorted_tuples(
        reports.retention_whole_weeks(spark, write_tables(tmp_path, f_sales=sales))
    ) == [
        (date(2024, 12, 23), 1, 1, 0, 0, 10, 0),
        (date(2024, 12, 30), 1, 1, 1, 0, 7, 10),
        (date(2024, 12, 30), 2, 0, 1, 1, 0, -4),
    ]


def test_price_list_deviation_compares_paid_prices_to_list_price_range(spark, tmp_path):
    orders = [
        order(amount, payment_amount=amount, quantity=3)
        for amount in ("6.00", "8.00", "12.00", "12.01")
    ]
    prices = [{"name": "kettle", "price": price} for price in (8, 12, 12, None)]
    data_dir = write_tables(
        tmp_path,
        user_order_log=[*orders, order("respelled", item_name="Kettle")],
        price_log=prices,
    )
    assert collect_sorted_tuples(reports.price_list_deviation(spark, data_dir)) == [
        (1, 5, 1, 1, 1, 6)
    ]


def test_history_reload_overwrites_incremental_sales_and_leaves_retention_unchanged(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        user_order_log=[order("old", "2025-12-23")],
        user_order_log_inc=[order("new", "2025-12-23", payment_amount="3.00")],
    )
    totals_df = jobs.history_reload_cycle(spark, data_dir).filter("row_count > 0")
    assert collect_sorted_tuples(
        totals_df, "table_name", "run_no", "control_total"
    ) == [
        *(("f_customer_retention", run_no, 3) for run_no in (3, 4)),
        *(
            ("f_sales", run_no, amount)
            for run_no, amount in enumerate([10, 10, 3, 10], start=1)
        ),
        *(
            ("user_order_log", run_no, amount)
            for run_no, amount in [(1, 10), (3, 3), (4, 10)]
        ),
    ]
