"""Aggregate the order stream into hourly orders, refunds and net revenue per city."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import is_refund, revenue, negate_if_refund, total
from tallyhouse.functions.times import day_of, distinct_dates_sql, hour_start
from tallyhouse.jobs.staging import DeliveryBatch
from tallyhouse.plans.staging import with_lot_partition
from tallyhouse.schemas import LOT_PARTITION, STREAM, TOTAL, Table
from tallyhouse.scratch import materialize_with
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import ORDER_INCREMENTS
from tallyhouse.streaming.feeds import start_job
from tallyhouse.warehouse import Warehouse

HOURLY_REVENUE = Table(
    "reports",
    "hourly_revenue",
    {
        "hour_start": "timestamp_ntz",
        "city_id": "bigint",
        "orders": "bigint",
        "refunds": "bigint",
        "net_revenue": TOTAL,
        "sale_day": "date",
    },
    key=("hour_start", "city_id"),
    partition="sale_day",
)
SET_ASIDE = Table(
    "quarantine",
    "hourly_revenue",
    {
        **ORDER_INCREMENTS.columns,
        "reason": "string",
        "delivery": "string",
        **LOT_PARTITION,
    },
    partition="lot",
)


def start_hourly_revenue(
    warehouse: Warehouse,
    orders: DataFrame,
    every: str | None = None,
    max_days_off: int = 3,
) -> StreamingQuery:
    """Maintain `HOURLY_REVENUE`. Orders over `max_days_off` days from their batch date are quarantined in `SET_ASIDE`.

    Lateness is measured against each row's own batch date. A watermark would track the maximum event time,
    so a single order dated years in the future would cause all subsequent orders to be dropped.
    """
    return start_job(
        warehouse,
        "hourly-revenue",
        orders,
        partial(_update_hourly_revenue, max_days_off=max_days_off),
        every,
    )


def _update_hourly_revenue(
    warehouse: Warehouse, batch: DataFrame, name: str, max_days_off: int
) -> None:
    classified_df = batch.selectExpr(
        "*",
        f"'{name}' AS delivery",
        f"'{STREAM}' AS source",
        f"""CASE WHEN uniq_id IS NULL THEN 'null_uniq_id'
                 WHEN NOT is_first THEN 'repeated'
                 WHEN date_time IS NULL THEN 'null_date_time'
                 WHEN city_id IS NULL THEN 'null_city_id'
                 WHEN datediff(batch_date, date(date_time)) > {max_days_off} THEN 'too_late'
                 WHEN datediff(date(date_time), batch_date) > {max_days_off} THEN 'dated_ahead'
            END AS reason""",
    )
    measures_df = classified_df.filter("reason IS NULL").select(
        hour_start("date_time").alias("hour_start"),
        "city_id",
        (~is_refund()).cast("bigint").alias("orders"),
        is_refund().cast("bigint").alias("refunds"),
        negate_if_refund(revenue()).alias("net_revenue"),
        day_of().alias("sale_day"),
    )
    (totals, stats), _ = run_concurrently(
        warehouse.spark,
        partial(
            materialize_with,
            _aggregate_hourly_revenue(measures_df),
            days=distinct_dates_sql("sale_day"),
        ),
        partial(
            _quarantine_orders, warehouse, classified_df.filter("reason IS NOT NULL")
        ),
    )
    warehouse.rewrite(
        HOURLY_REVENUE,
        stats["days"],
        lambda existing: _aggregate_hourly_revenue(existing.unionByName(totals)),
        name,
    )


def _quarantine_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    rejected_df, stats = materialize_with(
        with_lot_partition(orders), **DeliveryBatch.AGGREGATES
    )
    DeliveryBatch.of(rejected_df, stats).replace(warehouse, SET_ASIDE, rejected_df)


def _aggregate_hourly_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "city_id", "sale_day").agg(
        F.sum("orders").alias("orders"),
        F.sum("refunds").alias("refunds"),
        total("net_revenue").alias("net_revenue"),
    )
