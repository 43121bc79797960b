"""Entry points for running the jobs on a folder of Parquet tables.

The input folder is never modified. Each function creates a temporary warehouse in the cluster's shared
folder, copies in the mart tables it needs, runs its job there and returns the output table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.errors import EmptyDelivery, Stopped
from tallyhouse.functions.money import total
from tallyhouse.jobs.backfill import last_week, run_backfill
from tallyhouse.jobs.late_orders import reload_missed_orders
from tallyhouse.jobs.loads import (
    LoadOptions,
    LoadReport,
    load,
    run_full_load,
    run_increment,
    run_rebuild,
)
from tallyhouse.jobs.mart import extend_calendar, load_dimension, create_working_copy
from tallyhouse.jobs.retention import backfill_retention, run_retention
from tallyhouse.jobs.staging import stage_feed
from tallyhouse.operators.picking import flag_members
from tallyhouse.plans.calendar import dated_sales
from tallyhouse.plans.dimensions import CITY, CUSTOMER, ITEM, Dimension
from tallyhouse.plans.history import CUSTOMER_VERSIONS, build_customer_versions
from tallyhouse.plans.sales import (
    MISSED_ORDERS,
    NETTED_SALES,
    missed_orders,
    netted_sales,
)
from tallyhouse.plans.staging import deduplicate_records, staged_rows
from tallyhouse.quality.totals import control_totals
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    EXPORT,
    INCREMENT,
    LOAD_LOG,
    ORDERS,
    PRICES,
    RESEARCH,
    RETENTION,
    SALES,
    Feed,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_lines import LineTable
from tallyhouse.sources.dataset import CSV_LINES, Dataset
from tallyhouse.warehouse import Warehouse

BUSINESS_DATE = date(2025, 12, 30)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history export into the existing mart and return the sales fact."""
    warehouse = create_working_copy(spark, folder)
    run_full_load(warehouse, folder, options=LoadOptions(allow_empty=True))
    return warehouse.read(SALES)


def daily_increment(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """The sales fact after one business date's increment is loaded into the stored mart."""
    warehouse = create_working_copy(spark, folder)
    run_increment(warehouse, folder, business_date)
    return warehouse.read(SALES)


def daily_increment_with_retention(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Run the daily load and return the retention mart, which Tuesday loads refresh after writing the fact."""
    warehouse = create_working_copy(spark, folder)
    run_increment(warehouse, folder, business_date)
    return warehouse.read(RETENTION)


def backfill_last_week(
    spark: SparkSession, folder: str, today: date = date(2026, 1, 5)
) -> DataFrame:
    """The sales fact after the seven business dates before `today` are loaded, one at a time."""
    warehouse = create_working_copy(spark, folder)
    run_backfill(warehouse, folder, *last_week(today))
    return warehouse.read(SALES)


def backfill_resume_after_stop(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 12, 22),
    last: date = date(2026, 1, 18),
    stop_during: date = BUSINESS_DATE,
    days_per_run: int = 1,
) -> DataFrame:
    """Interrupt and resume a backfill, then return each date's load outcome and sales totals.

    The job stops between the dimension and fact loads for `stop_during`. The resumed run relies
    only on state persisted in the warehouse folder, and skips the dates logged as loaded.
    """

    def stop_before_sales(step_name: str, report: LoadReport) -> None:
        if step_name == "sales" and stop_during in report.business_dates():
            raise Stopped(f"stopped before the sales of {stop_during}")

    warehouse = create_working_copy(spark, folder)
    options = LoadOptions(side_feeds=())
    try:
        options_with_stop = replace(options, before_step=stop_before_sales)
        run_backfill(
            warehouse, folder, first, last, options_with_stop, days_per_run=days_per_run
        )
    except Stopped:
        warehouse = Warehouse(spark, warehouse.root)
        run_backfill(warehouse, folder, first, last, options, days_per_run=days_per_run)

    latest_outcome_expr = f"max_by(IF(error = '{EmptyDelivery.__name__}', 'empty', outcome), logged_at) AS outcome"
    outcomes = (
        warehouse.read(LOAD_LOG).groupBy("business_date").agg(expr(latest_outcome_expr))
    )
    days = warehouse.read(CALENDAR).filter(col("date_actual").between(first, last))
    sales_by_date = dated_sales(warehouse.read(SALES), days).groupBy(
        expr("sale_day AS business_date")
    )
    totals = sales_by_date.agg(
        count("*").alias("sale_rows"), total("payment_amount").alias("net_amount")
    )
    return outcomes.join(totals, "business_date", "left").fillna(0)


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the sales fact using only the calendar, the history export and all increments."""
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    run_rebuild(warehouse, folder, LoadOptions(allow_empty=True))
    return warehouse.read(SALES)


def csv_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the sales fact from the raw CSV files of all run folders, as archived in `csv_lines`.

    The same job can also discover and read the files on a file system, given the root of the run folders.
    """
    warehouse = create_working_copy(spark, folder, [CALENDAR])
    run_rebuild(
        warehouse,
        f"{folder}/{CSV_LINES.name}.parquet",
        LoadOptions(allow_empty=True, allow_incomplete=True),
    )
    return warehouse.read(SALES)


def history_reload_cycle(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] = (date(2025, 12, 22), date(2025, 12, 23)),
) -> DataFrame:
    """Return table row counts and control totals after a full load, each increment in `days`, and a full reload.

    Each run overwrites staging with its own delivery. The reloaded export overwrites sales with matching keys.
    """
    warehouse = create_working_copy(spark, folder)
    options = LoadOptions(allow_empty=True)
    totals = []
    load_history = partial(run_full_load, warehouse, folder)
    runs = [
        load_history,
        *(partial(run_increment, warehouse, folder, day) for day in days),
        load_history,
    ]
    for run_no, run in enumerate(runs, start=1):
        run(options=options)
        totals.append(
            materialize(
                control_totals(warehouse.read).select(lit(run_no).alias("run_no"), "*")
            )
        )
    return reduce(DataFrame.union, totals)


def land_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the raw order CSV rows: typed, validated and deduplicated by order id per file."""
    return _land_csv(spark, folder, ORDERS)


def land_activity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the raw activity CSV rows: typed and deduplicated by action id per file."""
    return _land_csv(spark, folder, ACTIVITY)


def land_research_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the raw market research CSV rows, keeping duplicates."""
    return _land_csv(spark, folder, RESEARCH)


def land_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the rows of the headerless price list CSV files, keeping duplicates."""
    return _land_csv(spark, folder, PRICES)


def stage_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the history export's orders. The export has no status column, so all default to shipped."""
    return _stage_and_read(
        ORDERS, Dataset(spark, folder).rows(ORDERS, EXPORT), "row_no"
    )


def stage_order_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the orders from all increments, deduplicating and validating each increment separately."""
    return _stage_and_read(
        ORDERS, Dataset(spark, folder).rows(ORDERS, INCREMENT), "batch_date", "row_no"
    )


def stage_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return activity from the export and all increments, keeping the first row per id and delivery."""
    return _stage_and_read(
        ACTIVITY, Dataset(spark, folder).rows(ACTIVITY), "row_no", "batch_date"
    )


def stage_customer_research(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return market research from the export and all increments. It has no key, so duplicates are kept."""
    return _stage_and_read(
        RESEARCH, Dataset(spark, folder).rows(RESEARCH), "batch_date"
    )


def stage_price_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the export's price list, excluding rows whose name exceeds the length limit."""
    return _stage_and_read(PRICES, Dataset(spark, folder).rows(PRICES, EXPORT))


def load_d_city(spark: SparkSession, folder: str) -> DataFrame:
    """Load the city dimension from all deliveries. A new city gets one row per spelling in its first delivery."""
    return _load_and_flag_dimension(spark, folder, CITY)


def load_d_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension from all deliveries.

    A new customer gets the first spelling of their name and the highest `city_id` delivered with it.
    """
    return _load_and_flag_dimension(spark, folder, CUSTOMER)


def load_d_item(spark: SparkSession, folder: str) -> DataFrame:
    """Load the item dimension from all deliveries. A new item gets the name from its first record."""
    return _load_and_flag_dimension(spark, folder, ITEM)


def extend_d_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the calendar to cover the full week of each missing order date, and return the added days."""
    return extend_calendar(
        create_working_copy(spark, folder, [CALENDAR]),
        Dataset(spark, folder).rows(ORDERS),
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from the export, with a validity period for each name and city."""
    orders = deduplicate_records(Dataset(spark, folder).rows(ORDERS, EXPORT))
    return Warehouse.scratch(spark).publish(
        CUSTOMER_VERSIONS, build_customer_versions(orders)
    )


def f_sales_netted(spark: SparkSession, folder: str) -> DataFrame:
    """Build a second sales fact that sums the orders per sale key, whereas the main fact keeps only the latest."""
    dataset = Dataset(spark, folder)
    netted = netted_sales(
        deduplicate_records(dataset.rows(ORDERS)), dataset.read(CALENDAR)
    )
    return (
        Warehouse.scratch(spark)
        .publish(NETTED_SALES, netted)
        .drop(NETTED_SALES.partition)
    )


def late_order_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that daily loads skip because they arrived in another date's increment.

    The output table is partitioned by sale date.
    """
    dataset = Dataset(spark, folder)
    missed = missed_orders(
        staged_rows(dataset.rows(ORDERS, INCREMENT), ORDERS), dataset.read(CALENDAR)
    )
    return (
        Warehouse.scratch(spark)
        .publish(MISSED_ORDERS, missed)
        .drop(MISSED_ORDERS.partition)
    )


def late_order_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load all increments, insert late-arriving orders whose sale keys are missing, and return the sales fact."""
    warehouse = create_working_copy(spark, folder)
    load(
        warehouse,
        Dataset(spark, folder),
        LoadOptions(allow_empty=True),
        source=INCREMENT,
    )
    reload_missed_orders(warehouse)
    return warehouse.read(SALES)


def weekly_retention(
    spark: SparkSession, folder: str, business_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Run the weekly retention job and return that Tuesday's customer metrics per item, labelled by week."""
    warehouse = Warehouse.scratch(spark)
    run_retention(warehouse, business_date, mart=Dataset(spark, folder))
    return warehouse.read(RETENTION)


def retention_upsert(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] = (date(2024, 12, 30), date(2024, 12, 31)),
) -> DataFrame:
    """Upsert several `days` of one week and return the retention mart. Each item keeps its last day's metrics."""
    warehouse = Warehouse.scratch(spark)
    for day in days:
        run_retention(warehouse, day, weekday=None, mart=Dataset(spark, folder))
    return warehouse.read(RETENTION)


def retention_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the retention mart for every Tuesday in the sales history."""
    warehouse = Warehouse.scratch(spark)
    backfill_retention(warehouse, mart=Dataset(spark, folder))
    return warehouse.read(RETENTION)


def _stage_and_read(feed: Feed, rows: DataFrame, *lineage_exprs: str) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    stage_feed(warehouse, feed, rows)
    return warehouse.read(feed.staging).selectExpr(*lineage_exprs, *feed.columns)


def _land_csv(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    rows = LineTable(Dataset(spark, folder).read(CSV_LINES)).rows(feed)
    return _stage_and_read(feed, rows, "row_no AS line_id", "delivery AS run_id")


def _load_and_flag_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_working_copy(spark, folder, [dimension.table])
    load_dimension(
        warehouse, dimension, staged_rows(Dataset(spark, folder).rows(ORDERS), ORDERS)
    )
    new_ids = warehouse.read(dimension.arrivals).select(dimension.id_column).distinct()
    return flag_members(
        warehouse.read(dimension.table), new_ids, [dimension.id_column], "is_new"
    )
