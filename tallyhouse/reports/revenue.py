"""Revenue reports by city and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    month,
    year,
)

from tallyhouse.functions.money import revenue, safe_ratio, total, units
from tallyhouse.functions.times import day_of, month_start
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import MONEY, TOTAL, Table

SALES_STAR = Table(
    "reports",
    "sales_star",
    {
        "id": "bigint",
        "sale_day": "date",
        "week_of_year": "int",
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "bigint",
        "payment_amount": MONEY,
        "revenue": "decimal(31,2)",
        "sale_month": "date",
    },
    key=("id",),
    partition="sale_month",
)


def sales_star(
    fact_df: DataFrame,
    calendar_df: DataFrame,
    cities_df: DataFrame,
    customers_df: DataFrame,
    items_df: DataFrame,
) -> DataFrame:
    """Build `SALES_STAR`: one row per sale with its dimension attributes, or nulls where unmatched.

    A city with multiple spellings uses the one that sorts first.
    """
    dimensions_by_key = {
        "city_id": cities_df.groupBy("city_id").agg(
            F.min("city_name").alias("city_name")
        ),
        "item_id": items_df,
        "customer_id": customers_df.drop("city_id"),
    }
    joined_df = fact_df
    for join_key, dimension_df in dimensions_by_key.items():
        joined_df = spread_join(joined_df, dimension_df, [join_key], keys_like=fact_df)
    dates_df = broadcast(
        calendar_df.selectExpr("date_id", "date_actual AS sale_day", "week_of_year")
    )
    star_df = joined_df.join(dates_df, "date_id", "left")
    return star_df.withColumns(
        {"revenue": revenue(), "sale_month": month_start("sale_day")}
    ).select(*SALES_STAR.columns)


def rollup(sales_df: DataFrame) -> DataFrame:
    """Roll up sales, refunds, exact distinct customers and net revenue by city-month, month, year and overall."""
    rollup_cols = ["year", "month", "city_id"]
    # Pre-aggregate by customer so the rollup does not expand every sale into four rows.
    customer_totals_df = (
        sales_df.withColumns({"year": year("sale_day"), "month": month("sale_day")})
        .groupBy(*rollup_cols, "customer_id")
        .agg(
            count("*").alias("sale_rows"),
            expr("count_if(payment_amount < 0) AS refund_rows"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    rollup_df = customer_totals_df.rollup(*rollup_cols).agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'city', 'month', 'year', 'total') AS level"
        ),
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("refund_rows").alias("refund_rows"),
        count_distinct("customer_id").alias("customers"),
        total("revenue").alias("net_revenue"),
    )
    return rollup_df.select(
        "level", *rollup_cols, "sale_rows", "refund_rows", "customers", "net_revenue"
    )


def city_trend(sales_df: DataFrame) -> DataFrame:
    """Return each city's gap-filled daily revenue from its first sale to its last, with rolling sums."""
    daily_df = sales_df.groupBy("city_id", "sale_day").agg(
        total(revenue()).alias("net_revenue")
    )
    window = Window.partitionBy("city_id").orderBy("sale_day")
    cumulative_df = (
        fill_missing_days(daily_df, "sale_day", ["city_id"])
        .fillna(0)
        .withColumn("so_far", F.sum("net_revenue").over(window))
    )
    return cumulative_df.select(
        "city_id",
        "sale_day",
        "net_revenue",
        *(
            (col("so_far") - lag("so_far", days, 0).over(window))
            .cast(TOTAL)
            .alias(f"revenue_{days}d")
            for days in (7, 28)
        ),
        lag("net_revenue", 7).over(window).alias("week_ago_revenue"),
    )


def market_share(orders_df: DataFrame, research_df: DataFrame) -> DataFrame:
    """Compare the shop's units and revenue with market totals for each month and city in either input."""
    shop_df = orders_df.select(
        month_start(day_of()).alias("month_start"),
        "city_id",
        "quantity",
        revenue().alias("revenue"),
    )
    market_df = research_df.select(
        month_start(day_of("date_id")).alias("month_start"),
        expr("geo_id AS city_id"),
        "sales_qty",
        "sales_amt",
    )
    return (
        shop_df.unionByName(market_df, allowMissingColumns=True)
        .dropna(subset=["month_start", "city_id"])
        .groupBy("month_start", "city_id")
        .agg(
            units("quantity").alias("own_units"),
            total("revenue").alias("own_revenue"),
            units("sales_qty").alias("market_units"),
            total("sales_amt").alias("market_revenue"),
        )
        .withColumn("revenue_share", safe_ratio("own_revenue", "market_revenue"))
    )
