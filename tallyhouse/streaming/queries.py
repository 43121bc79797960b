"""Entry points for running the streaming jobs on a folder of Parquet tables.

Each function replays the folder's feeds in `slices` slices into a new warehouse, restarting the job
between slices, and returns the job's output table. The result does not depend on `slices`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.mart import create_working_copy
from tallyhouse.schemas import (
    CALENDAR,
    CITIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    RETENTION,
    SALES,
)
from tallyhouse.sources.dataset import ACTIVITY_LOG, ORDER_INCREMENTS, Dataset
from tallyhouse.streaming.activity import (
    ORDER_LEAD_UPS,
    SESSIONS,
    start_lead_ups,
    start_sessions,
)
from tallyhouse.streaming.orders import (
    added_members,
    start_dimensions,
    start_retention,
    start_sales,
    start_staging,
)
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.revenue import HOURLY_REVENUE, start_hourly_revenue
from tallyhouse.warehouse import Warehouse

SLICES = 2


def stream_order_staging(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return the orders staged from the increment stream, deduplicated by id across batches."""
    warehouse = replay(
        Warehouse.scratch(spark),
        start_staging,
        Dataset(spark, folder),
        [ORDER_INCREMENTS],
        slices,
    )
    return warehouse.read(ORDERS.staging).select(
        "batch_date", "row_no", *ORDERS.columns
    )


def stream_dimension_inserts(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return the cities, customers and items that the order stream inserts into the existing dimensions."""
    warehouse = create_working_copy(spark, folder, [CITIES, CUSTOMERS, ITEMS])
    return added_members(
        replay(
            warehouse,
            start_dimensions,
            Dataset(spark, folder),
            [ORDER_INCREMENTS],
            slices,
        )
    )


def stream_sales_upsert(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return the sales fact table after upserting the order stream, with late orders under their order dates."""
    warehouse = create_working_copy(spark, folder)
    return replay(
        warehouse, start_sales, Dataset(spark, folder), [ORDER_INCREMENTS], slices
    ).read(SALES)


def stream_retention(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return the retention mart built from the order stream's Tuesday increments."""
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    return replay(
        warehouse, start_retention, Dataset(spark, folder), [ORDER_INCREMENTS], slices
    ).read(RETENTION)


def stream_hourly_revenue(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return orders, refunds and net revenue per hour and city, for orders within three days of their batch date."""
    warehouse = Warehouse.scratch(spark)
    replay(
        warehouse,
        start_hourly_revenue,
        Dataset(spark, folder),
        [ORDER_INCREMENTS],
        slices,
    )
    return warehouse.read(HOURLY_REVENUE).drop("sale_day")


def stream_activity_sessions(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return customer sessions after processing the entire activity stream."""
    warehouse = replay(
        Warehouse.scratch(spark),
        start_sessions,
        Dataset(spark, folder),
        [ACTIVITY_LOG],
        slices,
    )
    return warehouse.read(SESSIONS).drop("end_day")


def stream_actions_before_order(
    spark: SparkSession, folder: str, slices: int = SLICES
) -> DataFrame:
    """Return each streamed order with its customer's action count in the preceding hour."""
    warehouse = Warehouse.scratch(spark)
    replay(
        warehouse,
        start_lead_ups,
        Dataset(spark, folder),
        [ORDER_INCREMENTS, ACTIVITY_LOG],
        slices,
    )
    return warehouse.read(ORDER_LEAD_UPS).drop("date_time", "day")
