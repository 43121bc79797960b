"""Load the order stream into staging, the dimensions, the sales fact table and the retention mart.

`start_sales` includes `start_dimensions`, which includes `start_staging`, so run only one of the three per warehouse.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import TUESDAY
from tallyhouse.jobs.mart import load_dimension, load_sales
from tallyhouse.jobs.staging import DeliveryBatch, write_classified
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.plans.dimensions import DIMENSIONS, Dimension
from tallyhouse.plans.retention import daily_retention, periods
from tallyhouse.plans.sales import deduplicate_sales
from tallyhouse.plans.staging import rejection_reason
from tallyhouse.schemas import (
    CALENDAR,
    INCREMENT,
    ORDERS,
    RETENTION,
    SALE_KEY,
    SALES,
    STREAM,
    Table,
    omit_columns,
)
from tallyhouse.scratch import materialize_with
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.feeds import start_job
from tallyhouse.warehouse import Warehouse

# Input sales for the streaming retention metrics, stored separately from the fact table that the daily job loads.
RETENTION_SALES = Table(
    "ops",
    "retention_sales",
    omit_columns(SALES.columns, "id"),
    key=SALE_KEY,
    partition="date_id",
)


def start_staging(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage orders deduplicated by id, however late a duplicate arrives. Each micro-batch is a separate delivery."""
    return start_job(warehouse, "order-staging", orders, _stage, every)


def start_dimensions(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage orders and insert each new city, customer and item with the attributes from its first order."""
    return start_job(warehouse, "order-dimensions", orders, _stage_with_members, every)


def start_sales(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage orders, insert new dimension members and upsert sales. Late orders go to their order date's partition."""
    return start_job(warehouse, "order-sales", orders, _load_sales, every)


def start_retention(
    warehouse: Warehouse,
    orders: DataFrame,
    every: str | None = None,
    weekday: int = TUESDAY,
) -> StreamingQuery:
    """Maintain the retention mart from increments whose batch date falls on `weekday`, using the daily job's rules."""
    weekday_orders = orders.filter(F.weekday("batch_date") == weekday)
    return start_job(
        warehouse,
        "retention",
        weekday_orders,
        _recompute_retention,
        every,
        within=["batch_date"],
    )


def added_members(warehouse: Warehouse) -> DataFrame:
    """Return the members inserted into the three dimensions, each with its (last) name and source row."""
    member_dfs = (
        warehouse.read(dimension.arrivals).selectExpr(
            f"'{dimension.label}' AS dimension",
            f"{dimension.id_column} AS member_id",
            f"{dimension.names[-1]} AS name",
            "row_no AS first_row_no",
            "batch_date",
        )
        for dimension in DIMENSIONS
    )
    return reduce(DataFrame.union, member_dfs)


def _classify_batch(batch: DataFrame, name: str, source: str) -> DataFrame:
    with_lineage = batch.selectExpr(
        "*", f"'{name}' AS delivery", f"'{source}' AS source", "0 AS load_order"
    )
    return with_lineage.withColumn("reason", rejection_reason(ORDERS))


def _stage(warehouse: Warehouse, batch: DataFrame, name: str) -> DeliveryBatch:
    delivery, _ = write_classified(
        warehouse, ORDERS, _classify_batch(batch, name, STREAM)
    )
    return delivery


def _stage_with_members(
    warehouse: Warehouse, batch: DataFrame, name: str
) -> DeliveryBatch:
    delivery = _stage(warehouse, batch, name)
    staged = delivery.read(warehouse, ORDERS.staging)

    def add_members(dimension: Dimension) -> None:
        # Use only each member's first order, so the dimension does not depend on micro-batch boundaries.
        load_dimension(
            warehouse,
            dimension,
            first_row_per_group(staged, [dimension.id_column], ["row_no"]),
            delivery,
        )

    run_concurrently(
        warehouse.spark, *(partial(add_members, dimension) for dimension in DIMENSIONS)
    )
    return delivery


def _load_sales(warehouse: Warehouse, batch: DataFrame, name: str) -> None:
    delivery = _stage_with_members(warehouse, batch, name)
    load_sales(warehouse, delivery.read(warehouse, ORDERS.staging), delivery)


def _recompute_retention(warehouse: Warehouse, batch: DataFrame, name: str) -> None:
    """Recompute retention for the batch's days, since a third sale removes a customer from the returning count."""
    calendar = warehouse.read(CALENDAR)
    orders = _classify_batch(batch, name, INCREMENT).filter("reason IS NULL")
    sales, stats = materialize_with(
        deduplicate_sales(orders, calendar), date_ids="collect_set(date_id)"
    )
    if date_ids := stats["date_ids"]:
        days = calendar.filter(col("date_id").isin(date_ids))
        warehouse.upsert(RETENTION_SALES, date_ids, sales)
        metrics = daily_retention(warehouse.read(RETENTION_SALES, date_ids), days)
        warehouse.upsert(
            RETENTION,
            [period.period_name for period in periods(days).collect()],
            metrics,
        )
