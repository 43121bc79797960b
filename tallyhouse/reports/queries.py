"""Report entry points that run against a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.calendar import stored_sales
from tallyhouse.plans.retention import whole_week_retention
from tallyhouse.plans.sales import purchases
from tallyhouse.plans.staging import deduplicate_records
from tallyhouse.reports import (
    activity,
    baskets,
    customers,
    estimates,
    identity,
    items,
    revenue,
)
from tallyhouse.schemas import CALENDAR, CITIES, CUSTOMERS, EXPORT, ITEMS, ORDERS, SALES
from tallyhouse.sources.dataset import (
    ACTIVITY_LOG,
    ORDER_EXPORT,
    PRICE_LOG,
    RESEARCH_LOG,
    Dataset,
)
from tallyhouse.warehouse import Warehouse

PROFILE_DATE = date(2025, 3, 16)


def sales_star_export(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export the sales fact and its dimensions as a denormalized reporting table, partitioned by month.

    Overwrites any previous export in the warehouse under `root`.
    """
    dataset = Dataset(spark, folder)
    star_df = revenue.sales_star(
        *(dataset.read(table) for table in (SALES, CALENDAR, CITIES, CUSTOMERS, ITEMS))
    )
    return (
        Warehouse.at(spark, root)
        .publish(revenue.SALES_STAR, star_df)
        .drop(revenue.SALES_STAR.partition)
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net revenue, sales and customers by city and month, with subtotals and a grand total."""
    return revenue.rollup(_sales(spark, folder))


def city_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue per city, with rolling 7-day and 28-day sums and a 7-day lag."""
    return revenue.city_trend(_sales(spark, folder))


def market_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shop's monthly market share per city from the order export and market research data."""
    return revenue.market_share(
        _orders(spark, folder, EXPORT), Dataset(spark, folder).read(RESEARCH_LOG)
    )


def top_items_by_city_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling items per city and week."""
    return items.weekly_best_sellers(
        _sales(spark, folder), Dataset(spark, folder).read(ITEMS)
    )


def item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify items by revenue contribution: top (A), middle (B) and long tail (C)."""
    return items.abc_classes(Dataset(spark, folder).read(SALES))


def item_refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales, refunds and the refund rate per item and month."""
    return items.refund_rates(_sales(spark, folder))


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund in the order feed to its most likely original order."""
    raw_orders_df = Dataset(spark, folder).rows(ORDERS)
    return items.match_refunds(deduplicate_records(raw_orders_df), raw_orders_df)


def price_list_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prices paid in the export with list prices and total the discounts."""
    return items.price_deviation(
        _orders(spark, folder, EXPORT), Dataset(spark, folder).read(PRICE_LOG)
    )


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find item pairs that co-occur in the export's baskets, for cross-selling."""
    return baskets.frequent_item_pairs(_orders(spark, folder, EXPORT))


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size in the export's baskets, as bundle candidates."""
    return baskets.frequent_bundles(_orders(spark, folder, EXPORT))


def item_next_purchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by the strength of transitions to them across customers' consecutive orders in the export."""
    return baskets.next_purchase_rank(_orders(spark, folder, EXPORT))


def retention_whole_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returning and refunded customers per item over full weeks (the mart measures a single day)."""
    return whole_week_retention(_sales(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that purchases again in later months."""
    return customers.monthly_cohorts(purchases(_sales(spark, folder)))


def customer_lifecycle_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-time, retained, returned and lapsed customers per week."""
    return customers.weekly_lifecycle(purchases(_sales(spark, folder)))


def customer_rfm(
    spark: SparkSession, folder: str, as_of: date = PROFILE_DATE
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.rfm_scores(purchases(_sales(spark, folder)), as_of)


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first, minimum, maximum and median repurchase interval for each repeat customer."""
    return customers.repurchase_gaps(purchases(_sales(spark, folder)))


def second_purchase_curves(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Estimate time to second purchase per monthly cohort, accounting for right-censoring in recent cohorts."""
    return customers.second_purchase_curves(purchases(_sales(spark, folder)), as_of)


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down month-over-month revenue change into new, reactivation, expansion, contraction and churn."""
    return customers.revenue_bridge(purchases(_sales(spark, folder)))


def activity_session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize customer activity and count the orders attributed to each session."""
    return activity.session_conversion(_actions(spark, folder), _orders(spark, folder))


def order_last_action(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order in the export to the customer's last action in the preceding 24 hours."""
    return activity.with_last_action(
        _orders(spark, folder, EXPORT), _actions(spark, folder)
    )


def approx_item_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per item and month from stored daily sketches, mergeable over any period."""
    sketches_df = estimates.item_day_sketches(_sales(spark, folder))
    return estimates.item_customers(
        Warehouse.scratch(spark).publish(estimates.ITEM_DAY_SKETCHES, sketches_df)
    )


def approx_rolling_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active buyers."""
    return estimates.rolling_buyers(purchases(_sales(spark, folder)))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of prices paid per city and month."""
    return estimates.payment_quantiles(purchases(_sales(spark, folder)))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers, items and cities that account for about 1% or more of the export's rows."""
    return estimates.heavy_hitters(
        Dataset(spark, folder).read(ORDER_EXPORT), ["customer_id", "item_id", "city_id"]
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts linked transitively by exact matches on name and city."""
    return identity.exact_clusters(_identity_records(spark, folder))


def fuzzy_customer_matching(
    spark: SparkSession, folder: str, shared_accounts: Collection[int] = ()
) -> DataFrame:
    """Cluster accounts by person, matching names that differ by case, whitespace, Unicode form or a typo."""
    return identity.fuzzy_clusters(_identity_records(spark, folder), shared_accounts)


def cohort_retention_by_person(
    spark: SparkSession, folder: str, shared_accounts: Collection[int] = ()
) -> DataFrame:
    """Compute `cohort_retention` per person, so a purchase from a second account counts as a repeat purchase."""
    clusters_df = identity.fuzzy_clusters(
        _identity_records(spark, folder), shared_accounts
    )
    return customers.monthly_cohorts(
        identity.resolve_customer_ids(purchases(_sales(spark, folder)), clusters_df)
    )


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return stored_sales(Dataset(spark, folder).read)


def _orders(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Read orders deduplicated by ID, preferring the export's row, then the earliest to arrive in any increment."""
    return deduplicate_records(Dataset(spark, folder).rows(ORDERS, source))


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_records(Dataset(spark, folder).read(ACTIVITY_LOG))


def _identity_records(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return identity.distinct_identity_records(
        dataset.rows(ORDERS), dataset.read(CUSTOMERS)
    )
