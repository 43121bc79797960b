"""Entry points for running the data quality audits on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.calendar import stored_sales
from tallyhouse.plans.dimensions import DIMENSIONS
from tallyhouse.plans.sales import (
    change_set,
    filter_sales_to_order_days,
    deduplicate_sales,
)
from tallyhouse.plans.staging import staged_rows
from tallyhouse.quality import deliveries, reconciliation
from tallyhouse.quality.drift import feature_drift
from tallyhouse.quality.gate import evaluate_quality_gate
from tallyhouse.quality.references import (
    ReferencingTable,
    name_conflicts,
    find_orphan_keys,
)
from tallyhouse.schemas import (
    ACTIVITY,
    CALENDAR,
    CUSTOMERS,
    EXPORT,
    INCREMENT,
    ITEMS,
    ORDERS,
    RESEARCH,
    SALES,
)
from tallyhouse.sources.csv_lines import LineTable
from tallyhouse.sources.dataset import (
    ACTIVITY_LOG,
    CSV_LINES,
    ORDER_EXPORT,
    ORDER_INCREMENTS,
    RESEARCH_LOG,
    Dataset,
)


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift and malformed lines in each delivered CSV file, for review before loading."""
    return deliveries.audit_files(
        LineTable(Dataset(spark, folder).read(CSV_LINES)).lines()
    )


def increment_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What came for each business date, and whether its run fails, loads or also fills the retention mart."""
    dataset = Dataset(spark, folder)
    return deliveries.build_run_plan(
        *(dataset.rows(feed, INCREMENT) for feed in (ORDERS, ACTIVITY, RESEARCH))
    )


def order_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered order value that violates a warehouse constraint, with the violated rule."""
    dataset = Dataset(spark, folder)
    return deliveries.find_constraint_violations(
        dataset.rows(ORDERS), dataset.read(CALENDAR)
    )


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicated order ids. One variant means a harmless resend; more mean conflicting duplicates."""
    return deliveries.find_duplicate_ids(Dataset(spark, folder).rows(ORDERS))


def sale_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report sale keys where distinct orders in one delivery map to the same fact row."""
    return deliveries.key_conflicts(Dataset(spark, folder).rows(ORDERS))


def delivery_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of each order increment to reveal degrading feed quality."""
    return deliveries.profile_columns(
        Dataset(spark, folder).rows(ORDERS, INCREMENT), ORDERS
    )


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each increment's prices, quantities and order times against the history export."""
    dataset = Dataset(spark, folder)
    return feature_drift(dataset.rows(ORDERS, INCREMENT), dataset.rows(ORDERS, EXPORT))


def strict_batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report which increments a strict load would accept, with violation counts for the rest."""
    dataset = Dataset(spark, folder)
    orders = dataset.rows(ORDERS, INCREMENT)
    return evaluate_quality_gate(
        orders, dataset.read(CALENDAR), dataset.read(CUSTOMERS), dataset.read(ITEMS)
    ).drop("delivery")


def dimension_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report cities, customers and items with conflicting names, and how many orders differ from the stored name."""
    dataset = Dataset(spark, folder)
    return name_conflicts(
        dataset.rows(ORDERS),
        {dimension.label: dataset.read(dimension.table) for dimension in DIMENSIONS},
    )


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign keys in the fact table and the feeds that have no matching dimension row."""
    dataset = Dataset(spark, folder)
    order_foreign_keys = {
        dimension.id_column: dimension.label for dimension in DIMENSIONS
    }
    references = [
        (SALES, {**order_foreign_keys, "date_id": "calendar"}),
        (ORDER_EXPORT, order_foreign_keys),
        (ORDER_INCREMENTS, order_foreign_keys),
        (ACTIVITY_LOG, {"customer_id": "customer"}),
        (RESEARCH_LOG, {"geo_id": "city"}),
    ]
    member_ids = {
        dimension.label: dataset.read(dimension.table).select(dimension.id_column)
        for dimension in DIMENSIONS
    }
    return find_orphan_keys(
        [
            ReferencingTable(table.name, dataset.read(table), columns)
            for table, columns in references
        ],
        {**member_ids, "calendar": dataset.read(CALENDAR).select("date_id")},
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each delivery's order rows by load outcome."""
    dataset = Dataset(spark, folder)
    return reconciliation.reconcile_row_counts(
        dataset.rows(ORDERS), dataset.read(CALENDAR)
    )


def export_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the history export with the fact table by day, to decide whether a reload is needed."""
    return reconciliation.compare_with_mart(
        *_incoming_and_stored(Dataset(spark, folder), EXPORT)
    )


def f_sales_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what the pending increments would insert or update in the fact table, without modifying it."""
    return change_set(*_incoming_and_stored(Dataset(spark, folder), INCREMENT))


def daily_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with anomalous sales volume for their weekday, a sign of duplicate or missed loads."""
    return reconciliation.detect_volume_anomalies(
        stored_sales(Dataset(spark, folder).read)
    )


def _incoming_and_stored(dataset: Dataset, source: str) -> tuple[DataFrame, DataFrame]:
    orders = dataset.rows(ORDERS, source)
    calendar = dataset.read(CALENDAR)
    return deduplicate_sales(
        staged_rows(orders, ORDERS), calendar
    ), filter_sales_to_order_days(orders, dataset.read(SALES), calendar)
