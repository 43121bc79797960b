"""Tests comparing sketch-based approximate reports with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.functions.times import week_start
from tallyhouse.plans.calendar import stored_sales
from tallyhouse.plans.sql import DATED_SALES, PURCHASES
from tallyhouse.reports import estimates, queries
from tallyhouse.sources.dataset import Dataset
from tests.support import query_sql, sample_folder, collect_sorted_tuples, write_tables

ITEM_CUSTOMERS_SQL = f"""
    SELECT {{period}}, item_id, count(*), count(DISTINCT customer_id),
        count(DISTINCT customer_id) FILTER (payment_amount < 0)
    FROM {DATED_SALES} GROUP BY ALL ORDER BY ALL"""


@pytest.fixture(params=["sample", "odd"])
def folder(request: pytest.FixtureRequest, odd_folder: str) -> str:
    return odd_folder if request.param == "odd" else sample_folder("sf0.1")


def assert_close(
    estimated: list[tuple], exact: list[tuple], num_exact_columns: int
) -> None:
    """Assert that the first `num_exact_columns` columns are equal and the rest are within 5% or 1, whichever is larger."""
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:num_exact_columns] == exact_row[:num_exact_columns]
        assert estimated_row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=0.05, abs=1
        )


def test_item_customers_by_month(spark, folder):
    exact = query_sql(folder, ITEM_CUSTOMERS_SQL.format(period="month_start"))
    assert_close(
        collect_sorted_tuples(queries.approx_item_customers(spark, folder)), exact, 3
    )


def test_daily_sketches_roll_up_by_week(spark, odd_folder):
    sketches_df = estimates.item_day_sketches(
        stored_sales(Dataset(spark, odd_folder).read)
    )
    exact = query_sql(odd_folder, ITEM_CUSTOMERS_SQL.format(period="week_start"))
    assert_close(
        collect_sorted_tuples(
            estimates.item_customers(sketches_df, week_start("sale_day"))
        ),
        exact,
        3,
    )


def test_rolling_buyers(spark, folder):
    rolling_counts_sql = ", ".join(
        f"count(DISTINCT customer_id) FILTER (last_day - sale_day < {window_days})"
        for window_days in (1, 7, 28)
    )
    date_spine_sql = f"SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE FROM {PURCHASES}"
    exact = query_sql(
        folder,
        f"""SELECT last_day, {rolling_counts_sql}
        FROM ({date_spine_sql}) AS days(last_day) LEFT JOIN {PURCHASES} ON sale_day BETWEEN last_day - 27 AND last_day
        GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_tuples(queries.approx_rolling_buyers(spark, folder))
    assert_close(estimated, exact, 1)
    assert [row.count(0) for row in estimated] == [row.count(0) for row in exact]


def test_payment_quantiles_are_observed_values_within_rank_error(spark, folder):
    payments_sql = f"SELECT month_start, city_id, list_sort(list(payment_amount)) FROM {PURCHASES} GROUP BY ALL ORDER BY ALL"
    estimated = collect_sorted_tuples(queries.approx_payment_quantiles(spark, folder))
    for (*group_key, count, p50, p90, p99), (*expected_key, payments) in zip(
        estimated, query_sql(folder, payments_sql), strict=True
    ):
        assert (
            group_key == expected_key and count == len(payments) and p50 <= p90 <= p99
        )
        for quantile, amount in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lower_rank = bisect_left(payments, amount)
            upper_rank = bisect_right(payments, amount)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * count + 1
                and upper_rank >= (quantile - 0.01) * count - 1
            )


def test_heavy_hitter_counts_are_within_error_bounds(spark, folder):
    estimated_counts = {
        (column, key): row_count
        for column, key, row_count in queries.approx_heavy_keys(spark, folder).collect()
    }
    for column in ("customer_id", "item_id", "city_id"):
        exact_counts = query_sql(
            folder,
            f"SELECT {column}, count(*) FROM user_order_log WHERE {column} NOT NULL GROUP BY 1",
        )
        total_rows = sum(row_count for _, row_count in exact_counts)
        for key, row_count in exact_counts:
            estimate = estimated_counts.pop((column, key), None)
            assert (
                row_count < 0.01 * total_rows
                if estimate is None
                else row_count >= 0.005 * total_rows >= abs(estimate - row_count)
            )
    assert not estimated_counts


def test_empty_input_returns_no_estimates(spark, tmp_path):
    folder = write_tables(tmp_path)
    for name in (
        "approx_item_customers",
        "approx_rolling_buyers",
        "approx_payment_quantiles",
        "approx_heavy_keys",
    ):
        assert getattr(queries, name)(spark, folder).collect() == []
