"""Item-level sales, refund and pricing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from tallyhouse.functions.money import is_refund, revenue, safe_ratio, total
from tallyhouse.functions.times import month_start, week_start
from tallyhouse.operators.ordered import (
    previous_non_null,
    scan,
    scan_in_ranges,
    preceding_sum,
)
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize

# An item qualifies for a class if higher-ranked items account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def weekly_best_sellers(
    sales: DataFrame, items: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` items by net revenue per week and city, breaking ties by lowest item id."""
    group_keys = ["week_start", "city_id"]
    item_revenue = sales.groupBy(
        week_start("sale_day").alias("week_start"), "city_id", "item_id"
    ).agg(total(revenue()).alias("net_revenue"))
    top_items = top_n_per_group(
        item_revenue, group_keys, [desc("net_revenue"), "item_id"], top_n, "position"
    )
    return top_items.join(items, "item_id", "left").select(
        *group_keys, "position", "item_id", "item_name", "net_revenue"
    )


def abc_classes(sales_fact: DataFrame) -> DataFrame:
    """Rank items with positive net revenue and assign ABC classes by cumulative revenue share."""
    item_revenue = materialize(
        sales_fact.groupBy("item_id")
        .agg(total(revenue()).alias("net_revenue"))
        .filter("net_revenue > 0")
    )
    ranked = scan_in_ranges(
        item_revenue,
        [],
        [desc("net_revenue"), "item_id"],
        items_before=preceding_sum(lit(1)),
        revenue_before=preceding_sum(col("net_revenue")),
    )
    return ranked.withColumn(
        "all_revenue", item_revenue.agg(total("net_revenue")).scalar()
    ).selectExpr(
        "item_id",
        "net_revenue",
        "items_before + 1 AS position",
        "double(revenue_before + net_revenue) / double(all_revenue) AS running_share",
        f"""CASE WHEN revenue_before * 100 < all_revenue * {CLASS_A_PERCENT} THEN 'A'
                 WHEN revenue_before * 100 < all_revenue * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C'
            END AS abc_class""",
    )


def refund_rates(sales: DataFrame) -> DataFrame:
    """Aggregate purchases and refunds per item and month.

    Refunds are counted in the month they occur, so the refund rate can exceed 1.
    """
    return (
        sales.filter("payment_amount != 0")
        .groupBy(month_start("sale_day").alias("month_start"), "item_id")
        .agg(
            expr("count_if(payment_amount > 0) AS purchases"),
            expr("count_if(payment_amount < 0) AS refunds"),
            total(when(col("payment_amount") > 0, revenue())).alias("gross_revenue"),
            total(when(col("payment_amount") < 0, -revenue())).alias("refunded_value"),
        )
        .withColumn("refund_rate", safe_ratio("refunded_value", "gross_revenue"))
    )


def match_refunds(orders: DataFrame, raw_orders: DataFrame | None = None) -> DataFrame:
    """Match each refund to the customer's latest shipment of the item at or before it, with nulls if there is none.

    Pass `raw_orders` (the orders before deduplication) to make hot key detection cheaper.
    """
    valid_orders = orders.dropna(subset=["date_time", "customer_id", "item_id"]).select(
        "uniq_id",
        "customer_id",
        "item_id",
        "date_time",
        "payment_amount",
        is_refund().alias("is_refund"),
    )
    # On timestamp ties, sort shipments before refunds, with the smallest id last so that it is the one matched.
    order_by = ["date_time", "is_refund", desc("uniq_id")]
    last_shipment = previous_non_null(
        expr("IF(is_refund, NULL, struct(uniq_id, date_time, payment_amount))")
    )
    matched = scan(
        valid_orders,
        ["customer_id", "item_id"],
        order_by,
        keys_like=raw_orders,
        shipment=last_shipment,
    )
    return matched.filter("is_refund").selectExpr(
        "uniq_id AS refund_id",
        "customer_id",
        "item_id",
        "shipment.uniq_id AS shipment_id",
        "datediff(date(date_time), date(shipment.date_time)) AS days_between",
        "payment_amount - shipment.payment_amount AS amount_gap",
    )


def price_deviation(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each item's orders priced below or above its list price range, looked up by item name."""
    price_ranges = prices.dropna(subset=["name", "price"]).groupBy(
        expr("name AS item_name")
    )
    price_ranges = price_ranges.agg(
        F.min("price").alias("lowest"), F.max("price").alias("highest")
    )
    orders_by_price = (
        orders.dropna(subset=["item_id", "payment_amount"])
        .groupBy("item_id", "item_name", "payment_amount")
        .agg(
            count("*").alias("orders"),
            F.sum(col("quantity").cast("decimal(20)")).alias("quantity"),
        )
    )
    return (
        spread_join(orders_by_price, price_ranges, ["item_name"])
        .groupBy("item_id")
        .agg(
            F.sum("orders").alias("orders"),
            expr("sum(IF(lowest IS NULL, orders, 0)) AS unlisted"),
            expr("sum(IF(payment_amount < lowest, orders, 0)) AS below_list"),
            expr("sum(IF(payment_amount > highest, orders, 0)) AS above_list"),
            total(expr("greatest(lowest - payment_amount, 0) * quantity")).alias(
                "discount_total"
            ),
        )
    )
