"""Retention metrics: new, returning and refunded customers per item.

The retention mart labels its rows by week but measures only a single day. Every customer on that
day counts as new, and those with exactly two sales that day also count as returning.
`whole_week_retention` uses whole weeks and the full sales history instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.functions.money import revenue, total, round_to_integer
from tallyhouse.functions.times import week_label, week_start
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import RETENTION


def periods(days: DataFrame) -> DataFrame:
    """Map each calendar row's `date_id` to the `period_name` and `period_id` of its week."""
    return days.select(
        "date_id",
        week_label("first_day_of_week", "last_day_of_week").alias("period_name"),
        expr("bigint(week_of_year) AS period_id"),
    )


def daily_retention(sales: DataFrame, days: DataFrame) -> DataFrame:
    """Compute retention mart rows independently for each calendar row in `days`."""
    period_labels = broadcast(periods(days))
    daily_sales = sales.join(period_labels, "date_id", "left_semi").withColumn(
        "revenue", revenue()
    )
    buyers = daily_sales.groupBy("date_id", "item_id", "customer_id").agg(
        expr("true AS is_new"),
        expr("bool_or(payment_amount < 0) AS is_refunded"),
        expr("sum(revenue) AS new_revenue"),
    )
    item_metrics = (
        buyers.unionByName(_returning_buyers(daily_sales), allowMissingColumns=True)
        .groupBy("date_id", "item_id")
        .agg(
            expr("int(count_if(is_new)) AS new_customers_count"),
            expr("int(count_if(is_returning)) AS returning_customers_count"),
            expr("int(count_if(is_refunded)) AS refunded_customer_count"),
            expr("int(count_if(is_refunded)) AS customers_refunded"),
            round_to_integer(F.sum("new_revenue")).alias("new_customers_revenue"),
            round_to_integer(F.sum("returning_revenue")).alias(
                "returning_customers_revenue"
            ),
        )
    )
    return item_metrics.join(period_labels, "date_id").selectExpr(*RETENTION.columns)


def _returning_buyers(sales: DataFrame) -> DataFrame:
    """Return one row per day, item and customer, for customers with exactly two sales that day.

    With only two sales, the min and max item ids cover both. This allows an aggregation instead of
    a per-customer window, so a high-volume account is partially aggregated before the shuffle.
    """
    customers = sales.groupBy("date_id", "customer_id").agg(
        expr("count(*) AS sales"),
        expr("""IF(min(item_id) = max(item_id),
                  map(min(item_id), sum(revenue)),
                  map(min(item_id), min_by(revenue, item_id), max(item_id), max_by(revenue, item_id))
               ) AS revenue_by_item"""),
    )
    return customers.filter("sales = 2").selectExpr(
        "date_id",
        "explode(revenue_by_item) AS (item_id, returning_revenue)",
        "true AS is_returning",
    )


def whole_week_retention(sales: DataFrame) -> DataFrame:
    """Compute retention per week and item from sales that have a `sale_day` column.

    A customer is new in the week of their first sale and returning in any week with two or more sales.
    """
    weekly_sales = sales.withColumn("week_start", week_start("sale_day"))
    customer_week_keys = ["customer_id", "week_start"]
    first_week = F.min("week_start").over(Window.partitionBy("customer_id"))
    customer_status = (
        weekly_sales.groupBy(*customer_week_keys)
        .agg(expr("count(*) >= 2 AS is_returning"))
        .withColumn("is_new", col("week_start") == first_week)
        .filter("is_new OR is_returning")
    )
    buyers = weekly_sales.groupBy(*customer_week_keys, "item_id").agg(
        expr("bool_or(payment_amount < 0) AS is_refunded"),
        F.sum(revenue()).alias("revenue"),
    )
    return (
        spread_join(buyers, customer_status, customer_week_keys, keys_like=weekly_sales)
        .groupBy("week_start", "item_id")
        .agg(
            expr("int(count_if(is_new)) AS new_customers_count"),
            expr("int(count_if(is_returning)) AS returning_customers_count"),
            expr("int(count_if(is_refunded)) AS refunded_customer_count"),
            total(expr("IF(is_new, revenue, NULL)")).alias("new_customers_revenue"),
            total(expr("IF(is_returning, revenue, NULL)")).alias(
                "returning_customers_revenue"
            ),
        )
    )
