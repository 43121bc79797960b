"""Reconciliation metrics for signing off a load: table control totals and per-run load statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    some,
    weekday,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.times import TUESDAY
from tallyhouse.operators.picking import flag_members
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.plans.retention import periods
from tallyhouse.plans.sales import skip_reason
from tallyhouse.quality.constraints import ReadTable
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    DELIVERY_FILES,
    FEEDS,
    ORDERS,
    PRICES,
    RESEARCH,
    RETENTION,
    SALE_KEY,
    SALES,
    TOTAL,
)

CONTROL_COLUMNS = (
    (ORDERS.staging, "payment_amount"),
    (ACTIVITY.staging, "quantity"),
    (RESEARCH.staging, "sales_amt"),
    (PRICES.staging, "price"),
    (SALES, "payment_amount"),
    (RETENTION, "new_customers_revenue"),
)


def control_totals(read_table: ReadTable) -> DataFrame:
    """Return the `row_count` and control column sum (0 if it has no values) for each table in `CONTROL_COLUMNS`."""
    totals = (
        read_table(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            total(col(column).cast(TOTAL)).alias("control_total"),
        )
        for table, column in CONTROL_COLUMNS
    )
    return reduce(DataFrame.union, totals)


def daily_totals(read_table: ReadTable, previous_sales: DataFrame) -> DataFrame:
    """Return the daily row count and net amount of the sales fact table.

    `kept_rows` counts the rows whose id and sale key also appear in the `previous_sales` snapshot.
    Tuesdays include the retention mart's row count and new customer revenue for that week; other days report 0.
    """
    sales_by_day = flag_members(
        read_table(SALES), previous_sales, ["id", *SALE_KEY], "is_kept"
    ).groupBy("date_id")
    daily_sales = sales_by_day.agg(
        count("*").alias("sale_rows"),
        count_if("is_kept").alias("kept_rows"),
        total("payment_amount").alias("net_amount"),
    )
    retention_aggs = count("*").alias("retention_rows"), F.sum(
        "new_customers_revenue"
    ).alias("retention_revenue")
    tuesdays = periods(
        read_table(CALENDAR).filter(weekday("date_actual") == TUESDAY)
    ).select("date_id", "period_name")
    retention = (
        read_table(RETENTION)
        .join(broadcast(tuesdays), "period_name")
        .groupBy("date_id")
        .agg(*retention_aggs)
    )
    return daily_sales.join(broadcast(retention), "date_id", "left").fillna(
        0, ["retention_rows", "retention_revenue"]
    )


def run_outcomes(read_table: ReadTable) -> DataFrame:
    """Return one row per loaded run and expected file, with its staged row count (null if `is_missing`).

    A run is marked 'failed' if any file is missing. `run_sales` counts the distinct sale keys in the
    run's eligible staged orders, including keys superseded by another run.
    """
    row_counts = reduce(
        DataFrame.union,
        (
            read_table(feed.row_counts).withColumn("feed", lit(feed.name))
            for feed in FEEDS
        ),
    )
    file_key = ["delivery", "source", "feed"]
    staged_counts = (
        row_counts.filter("reason IS NULL")
        .groupBy(*file_key)
        .agg(F.sum("rows").alias("rows"))
    )
    files = (
        read_table(DELIVERY_FILES)
        .groupBy(*file_key, "file_name")
        .agg(every("is_missing").alias("is_missing"))
    )
    eligible_orders = with_date_id(
        read_table(ORDERS.staging), read_table(CALENDAR)
    ).filter(skip_reason().isNull())
    sale_counts = eligible_orders.groupBy("delivery").agg(
        count_distinct(*SALE_KEY).alias("sales")
    )
    has_failed = some("is_missing").over(Window.partitionBy("delivery"))
    return (
        files.join(staged_counts, file_key, "left")
        .join(sale_counts, "delivery", "left")
        .select(
            col("delivery").alias("run_id"),
            "file_name",
            "is_missing",
            expr("IF(is_missing, NULL, coalesce(rows, 0)) AS staged_rows"),
            when(has_failed, "failed").otherwise("ok").alias("run_outcome"),
            expr("coalesce(sales, 0) AS run_sales"),
        )
    )
