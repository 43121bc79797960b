"""Approximate aggregates from mergeable sketches, used where exact results would shuffle every customer id."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallyhouse.functions.times import explode_date_range, month_start
from tallyhouse.operators.skew import frequent_values
from tallyhouse.schemas import Table
from tallyhouse.scratch import materialize

# HyperLogLog with 2^13 registers has a standard error of 1.2% and stays compact at low cardinality.
REGISTER_BITS = 13
# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY within each group.
RANK_ACCURACY = 1_000

ITEM_DAY_SKETCHES = Table(
    "reports",
    "item_day_sketches",
    {
        "sale_day": "date",
        "item_id": "bigint",
        "sale_rows": "bigint",
        "customers": "binary",
        "refunded_customers": "binary",
        "month_start": "date",
    },
    key=("sale_day", "item_id"),
    partition="month_start",
)


def item_day_sketches(sales: DataFrame) -> DataFrame:
    """Build `ITEM_DAY_SKETCHES` rows: HLL sketches of customers and refunded customers per item and day."""
    return sales.groupBy("sale_day", "item_id").agg(
        count("*").alias("sale_rows"),
        _sketch("customer_id").alias("customers"),
        _sketch(expr("IF(payment_amount < 0, customer_id, NULL)")).alias(
            "refunded_customers"
        ),
        month_start("sale_day").alias("month_start"),
    )


def item_customers(
    sketches: DataFrame, period: Column | str = "month_start"
) -> DataFrame:
    """Merge daily `sketches` to estimate distinct and refunded customers per item and `period` of whole days."""
    return sketches.groupBy(period, "item_id").agg(
        F.sum("sale_rows").alias("sale_rows"),
        _estimate_distinct("customers").alias("customers"),
        _estimate_distinct("refunded_customers").alias("refunded_customers"),
    )


def rolling_buyers(
    purchases: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers over trailing `window_days` windows for each day from the first purchase to the last."""
    daily_sketches = materialize(
        purchases.groupBy("sale_day").agg(_sketch("customer_id").alias("buyers"))
    )
    exploded = daily_sketches.selectExpr(
        "sale_day", "buyers", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    estimates = exploded.groupBy(expr("sale_day + age AS sale_day")).agg(
        *(
            _estimate_distinct(expr(f"IF(age < {days}, buyers, NULL)")).alias(
                f"buyers_{days}d"
            )
            for days in window_days
        )
    )
    date_bounds = daily_sketches.selectExpr(
        "min(sale_day) AS first_day", "max(sale_day) AS last_day"
    )
    date_spine = date_bounds.select(
        explode_date_range("first_day", "last_day").alias("sale_day")
    )
    return date_spine.join(estimates, "sale_day", "left").fillna(0)


def payment_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate payment amount percentiles per month and city. Each result is a value observed in that group."""
    quantiles = percentile_approx(
        "payment_amount",
        [percentile / 100 for percentile in percentiles],
        RANK_ACCURACY,
    )
    aggregated = purchases.groupBy(
        month_start("sale_day").alias("month_start"), "city_id"
    ).agg(count("*").alias("purchases"), quantiles.alias("quantiles"))
    percentile_exprs = (
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return aggregated.selectExpr(
        "month_start", "city_id", "purchases", *percentile_exprs
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return every value that accounts for at least `min_support` of its column's non-null rows.

    False positives are possible, but none has a frequency below half of `min_support`.
    """
    candidates = frequent_values(df, columns, ceil(2 / min_support))
    above_threshold = candidates.filter(
        col("estimated_rows") >= col("all_rows") * (0.75 * min_support)
    )
    return above_threshold.selectExpr(
        "column_name", "value AS key_value", "estimated_rows"
    )


def _sketch(id_column: Column | str) -> Column:
    return hll_sketch_agg(id_column, REGISTER_BITS)


def _estimate_distinct(sketch_column: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
