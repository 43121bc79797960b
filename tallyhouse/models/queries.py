"""Entry points for fitting and scoring the models on a folder of Parquet tables.

Each function saves its model to the warehouse under `root`, or to a temporary one, and scores from
there. With `fit=False` it uses the previously saved model. If the stored sales extend past the
cutoff, actual outcomes are returned alongside the predictions, so the result is a backtest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import customers, demand, recommendations, refunds, segments
from tallyhouse.plans.calendar import stored_sales
from tallyhouse.plans.sales import purchases
from tallyhouse.reports.customers import purchase_profiles
from tallyhouse.reports.queries import PROFILE_DATE
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse

CUTOFF = date(2024, 12, 1)


def churn_prediction(
    spark: SparkSession,
    folder: str,
    cutoff: date = CUTOFF,
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days after `cutoff`."""
    warehouse = Warehouse.at(spark, root)
    visits = materialize(
        customers.customer_visits(purchases(_read_sales(spark, folder)))
    )
    if fit:
        customers.fit_churn(warehouse, visits, cutoff)
    return customers.score_churn(warehouse, visits, cutoff)


def customer_value_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = CUTOFF,
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Forecast each customer's spend in the 90 days after `cutoff`."""
    warehouse = Warehouse.at(spark, root)
    visits = materialize(
        customers.customer_visits(purchases(_read_sales(spark, folder)))
    )
    if fit:
        customers.fit_value(warehouse, visits, cutoff)
    return customers.score_value(warehouse, visits, cutoff)


def customer_segments(
    spark: SparkSession,
    folder: str,
    as_of: date = PROFILE_DATE,
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend, numbered from 0 by ascending spend."""
    warehouse = Warehouse.at(spark, root)
    profiles = materialize(
        purchase_profiles(purchases(_read_sales(spark, folder)), as_of)
    )
    if fit:
        segments.fit_segments(warehouse, profiles)
    return segments.assign_segments(warehouse, profiles)


def item_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: date = CUTOFF,
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Recommend the top ten items for each customer, excluding items they had purchased by `cutoff`."""
    warehouse = Warehouse.at(spark, root)
    purchase_counts = materialize(
        recommendations.count_item_purchases(
            purchases(_read_sales(spark, folder)), cutoff
        )
    )
    if fit:
        recommendations.fit_segments(warehouse, purchase_counts)
    return recommendations.recommend_items(warehouse, purchase_counts)


def demand_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2025, 2, 2),
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Forecast each item's weekly units for the four weeks after `cutoff`, which must be a Sunday."""
    warehouse = Warehouse.at(spark, root)
    weekly_sales = demand.weekly_units(purchases(_read_sales(spark, folder)))
    if fit:
        demand.fit_demand(warehouse, weekly_sales, cutoff)
    return demand.forecast_demand(warehouse, weekly_sales, cutoff)


def refund_risk(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 1, 31),
    root: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Predict the 30-day refund probability of purchases from `first` to `last`, training on sales before `first`."""
    warehouse = Warehouse.at(spark, root)
    sales = _read_sales(spark, folder)
    if fit:
        refunds.fit_refund_risk(warehouse, sales, first - timedelta(days=1))
    return refunds.score_refund_risk(warehouse, sales, first, last)


def _read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stored_sales(Dataset(spark, folder).read)
