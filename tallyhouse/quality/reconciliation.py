"""Reconciliation checks between delivered rows, loaded rows and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    count,
    expr,
    min_by,
    sort_array,
    weekday,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.plans.sales import is_due
from tallyhouse.plans.staging import first_violated_rule
from tallyhouse.schemas import ORDERS, SALE_KEY

# Each day is compared with the same weekday in this many preceding weeks.
BASELINE_WEEKS = 4


def reconcile_row_counts(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the rows that a load keeps, and those it drops for each reason, per delivery.

    Counts are aggregated by id, then by sale key, which avoids joining back to the input rows.
    """
    delivery_key = ["load_order", "batch_date"]
    flagged = with_date_id(orders, calendar).withColumns(
        {"is_valid": first_violated_rule(ORDERS).isNull(), "is_due": is_due()}
    )
    counts_by_id = flagged.groupBy(*delivery_key, "uniq_id").agg(
        expr("count(*) AS delivered"),
        expr("IF(uniq_id IS NULL, count(*), 1) AS firsts"),
        *(
            min_by(name, "row_no").alias(name)
            for name in ("is_valid", "is_due", *SALE_KEY)
        ),
    )
    counts_by_key = counts_by_id.groupBy(
        *delivery_key, "is_valid", "is_due", *SALE_KEY
    ).agg(F.sum("delivered").alias("delivered"), F.sum("firsts").alias("firsts"))
    is_eligible = "is_valid AND is_due AND date_id IS NOT NULL"
    return (
        counts_by_key.groupBy(*delivery_key)
        .agg(
            expr("sum(delivered) AS delivered"),
            expr("sum(delivered - firsts) AS repeated"),
            expr("sum(IF(is_valid, 0, firsts)) AS invalid"),
            expr("sum(IF(is_valid AND NOT is_due, firsts, 0)) AS other_day"),
            expr(
                "sum(IF(is_valid AND is_due AND date_id IS NULL, firsts, 0)) AS no_calendar_day"
            ),
            expr(f"sum(IF({is_eligible}, firsts - 1, 0)) AS superseded"),
            expr(f"count_if({is_eligible}) AS loaded"),
        )
        .drop("load_order")
    )


def compare_with_mart(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the keys and measures of `exported` and `stored` sales for each day in the export."""
    joined = exported.selectExpr(
        *SALE_KEY, "(quantity, payment_amount) AS export"
    ).join(
        stored.selectExpr(*SALE_KEY, "(quantity, payment_amount) AS mart"),
        list(SALE_KEY),
        "full",
    )
    return (
        joined.groupBy("date_id")
        .agg(
            expr("count_if(mart IS NULL) AS only_export"),
            expr("count_if(export IS NULL) AS only_mart"),
            expr("count_if(export = mart) AS matching"),
            expr("count_if(export != mart) AS differing"),
            total(
                expr(
                    "coalesce(export.payment_amount, 0) - coalesce(mart.payment_amount, 0)"
                )
            ).alias("amount_gap"),
        )
        .filter("only_export + matching + differing > 0")
    )


def detect_volume_anomalies(sales: DataFrame) -> DataFrame:
    """Count `sales` per `sale_day`, flagging counts over twice or under half the weekday's trailing median."""
    daily_counts = fill_missing_days(
        sales.groupBy("sale_day").agg(count("*").alias("sale_rows")), "sale_day"
    ).fillna(0)
    baseline_window = (
        Window.partitionBy(weekday("sale_day"))
        .orderBy("sale_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    with_history = daily_counts.withColumn(
        "usual", sort_array(collect_list("sale_rows").over(baseline_window))
    )
    median = f"(usual[{(BASELINE_WEEKS - 1) // 2}] + usual[{BASELINE_WEEKS // 2}]) / 2"
    flag = "CASE WHEN sale_rows > 2 * baseline THEN 'high' WHEN sale_rows < baseline / 2 THEN 'low' ELSE 'normal' END"
    return (
        with_history.filter(array_size("usual") == BASELINE_WEEKS)
        .selectExpr("sale_day", "sale_rows", f"{median} AS baseline")
        .withColumn("flag", expr(flag))
    )
