"""Test reports and audits on hand-written rows with results that are easy to verify manually."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tallyhouse.quality.drift import feature_drift
from tallyhouse.reports import queries
from tallyhouse.schemas import EXPORT, INCREMENT, ORDERS
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    action,
    order,
    sale,
    sample_folder,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("change", "drifted"),
    [
        ({}, []),
        ({"payment_amount": "payment_amount * 1.3"}, ["price"]),
        (
            {"payment_amount": "payment_amount * 100", "quantity": "quantity * 2"},
            ["price", "quantity"],
        ),
        ({"date_time": "date_time - INTERVAL 3 HOURS"}, ["time_of_day"]),
        ({"date_time": "date_time + INTERVAL 3 HOURS"}, ["time_of_day"]),
    ],
)
def test_currency_or_time_zone_change_is_flagged_as_drift_in_every_increment(
    spark, change, drifted
):
    dataset = Dataset(spark, sample_folder("sf0.1"))
    increments_df = dataset.rows(ORDERS, INCREMENT).withColumns(
        {name: expr(expression) for name, expression in change.items()}
    )
    drift_flags_df = (
        feature_drift(increments_df, dataset.rows(ORDERS, EXPORT))
        .select("feature", "drifted")
        .distinct()
    )
    assert collect_sorted_tuples(drift_flags_df) == [
        (feature, feature in drifted)
        for feature in ("price", "quantity", "time_of_day")
    ]


def test_censored_customers_do_not_lower_second_purchase_curve(spark, tmp_path):
    purchase_days = {
        1: [20250301, 20250311],
        2: [20250301],
        3: [20250314],
        4: [20250315, 20250401],
    }
    sales = [
        sale(day, customer_id=customer)
        for customer, days in purchase_days.items()
        for day in days
    ]
    data_dir = write_tables(tmp_path, f_sales=sales)
    curve_df = queries.second_purchase_curves(
        spark, data_dir, as_of=date(2025, 3, 16)
    ).drop("cohort_month")
    assert collect_sorted_tuples(curve_df) == [
        (1, 4, 0, 0.0),
        (2, 3, 0, 0.0),
        (10, 2, 1, 0.5),
        (15, 1, 0, 0.5),
    ]
    full_history_curve = collect_sorted_tuples(
        queries.second_purchase_curves(spark, data_dir), "days", "waiting", "returned"
    )
    assert full_history_curve == [(10, 4, 1), (17, 3, 1), (18, 2, 0), (31, 1, 0)]


def test_revenue_bridge_ends_at_last_purchase_month(spark, tmp_path):
    purchases = [
        (20250105, 1, "10"),
        (20250106, 2, "5"),
        (20250201, 1, "14"),
        (20250430, 2, "7"),
    ]
    data_dir = write_tables(
        tmp_path,
        f_sales=[sale(day, 1, customer, amount) for day, customer, amount in purchases],
    )
    columns = (
        "month(month_start)",
        "previous_revenue",
        "new",
        "returned",
        "grown",
        "shrunk",
        "lapsed",
        "revenue",
    )
    assert collect_sorted_tuples(
        queries.customer_revenue_bridge(spark, data_dir), *columns
    ) == [
        (1, 0, 15, 0, 0, 0, 0, 15),
        (2, 15, 0, 0, 4, 0, 5, 14),
        (3, 14, 0, 0, 0, 0, 14, 0),
        (4, 0, 0, 7, 0, 0, 0, 7),
    ]


def test_revenue_bridge_reconciles_month_over_month(spark, odd_folder):
    bridge_df = queries.customer_revenue_bridge(spark, odd_folder)
    residuals = collect_sorted_tuples(
        bridge_df,
        "previous_revenue + new + returned + grown - shrunk - lapsed - revenue",
    )
    assert len(residuals) > 3 and set(residuals) == {(0,)}


def test_abc_classes_change_exactly_at_cumulative_share_thresholds(spark, tmp_path):
    sales = [
        sale(20250301, item, amount=amount)
        for item, amount in enumerate(["80", "15", "2.5", "2.5", "-9", "0"])
    ]
    classes_df = queries.item_abc_classes(spark, write_tables(tmp_path, f_sales=sales))
    assert collect_sorted_tuples(classes_df, "position", "item_id", "abc_class") == [
        (1, 0, "A"),
        (2, 1, "B"),
        (3, 2, "C"),
        (4, 3, "C"),
    ]


def test_attribution_window_is_exactly_24_hours(spark, tmp_path):
    order_times = {
        "before": "29 09:59:59",
        "soon": "29 10:00:01.9",
        "last": "30 10:00:00",
        "over": "30 10:00:00.000001",
    }
    data_dir = write_tables(
        tmp_path,
        user_order_log=[
            order(uniq_id, f"2025-12-{time}") for uniq_id, time in order_times.items()
        ],
        user_activity_log=[
            action("a", "2025-12-29 10:00:00"),
            action("b", "2025-12-29 10:00:00"),
        ],
    )
    attributions = collect_sorted_tuples(
        queries.order_last_action(spark, data_dir),
        "uniq_id",
        "action_row_no",
        "seconds_before",
    )
    assert attributions == [
        ("before", None, None),
        ("last", 2, 86_400),
        ("over", None, None),
        ("soon", 2, 1),
    ]
