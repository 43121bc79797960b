"""Customer churn and spend models for a fixed prediction horizon.

Both models train on the latest labels available at the cutoff: features are computed as of one
horizon before the cutoff, and labels come from each customer's activity between then and the cutoff.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, least, lit, var_pop

from tallyhouse.functions.money import revenue, total
from tallyhouse.models.regression import (
    BINOMIAL,
    GAUSSIAN,
    POISSON,
    WEIGHT_DECIMALS,
    Regression,
)
from tallyhouse.session import run_concurrently, persisted
from tallyhouse.warehouse import Warehouse

HORIZON_DAYS = 90
RECENT_DAYS = 30

# Visits count purchase days rather than rows, so a high-volume shared account is not an outlier.
ACTIVITY_FEATURES = {
    "log_recency": "ln(1 + recency)",
    "log_tenure": "ln(1 + tenure)",
    "log_visits": "ln(visits)",
    "log_past_visits": "ln(0.5 + past_visits)",
    "log_recent_visits": "ln(0.5 + recent_visits)",
    "log_missed_visits": f"ln(1 + recency * visits / (tenure - recency + {RECENT_DAYS}))",
}
# The last two features let the model downweight a customer's own average when it is based on few visits.
BASKET_FEATURES = {
    "log_basket": "log_basket",
    "doubt": "1 / visits",
    "doubted_log_basket": "log_basket / visits",
}

# The names under which the models are saved.
CHURN = "churn"
VISITS = "visits"
LOG_BASKET = "log_basket"


def customer_visits(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into total `spend` per customer and `sale_day`."""
    return purchases.groupBy("customer_id", "sale_day").agg(
        total(revenue()).alias("spend")
    )


def build_customer_features(visits: DataFrame, as_of: date) -> DataFrame:
    """Build features for customers with visits up to `as_of`, plus `next_*` labels from the following horizon."""
    with_age = visits.withColumn("age", datediff(lit(as_of), "sale_day")).filter(
        f"age >= -{HORIZON_DAYS}"
    )
    in_lookback = f"age BETWEEN 0 AND {HORIZON_DAYS - 1}"
    customers = with_age.groupBy("customer_id").agg(
        F.expr("count_if(age >= 0) AS visits"),
        F.expr("min(age) FILTER (WHERE age >= 0) AS recency"),
        F.expr("max(age) AS tenure"),
        F.expr(f"count_if({in_lookback}) AS past_visits"),
        F.expr(f"count_if(age BETWEEN 0 AND {RECENT_DAYS - 1}) AS recent_visits"),
        F.expr(
            "avg(ln(1 + greatest(double(spend), 0))) FILTER (WHERE age >= 0) AS log_basket"
        ),
        total(F.expr(f"IF({in_lookback}, spend, NULL)")).alias("past_spend"),
        F.expr("count_if(age < 0) AS next_visits"),
        total(F.expr("IF(age < 0, spend, NULL)")).alias("next_spend"),
    )
    features = {
        name: F.expr(expr)
        for name, expr in (ACTIVITY_FEATURES | BASKET_FEATURES).items()
    }
    return customers.filter("visits > 0").withColumns(features)


def fit_churn(warehouse: Warehouse, visits: DataFrame, cutoff: date) -> None:
    """Fit and save a logistic regression for churn, defined as no purchase within the horizon."""
    Regression.fit(
        CHURN,
        BINOMIAL,
        ACTIVITY_FEATURES,
        _build_training_set(visits, cutoff),
        col("next_visits") == 0,
    ).save(warehouse)


def score_churn(warehouse: Warehouse, visits: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's `churn_probability` and a `churned` label based on the `visits` available after `as_of`."""
    return build_customer_features(visits, as_of).select(
        "customer_id",
        Regression.load(warehouse, CHURN).prediction().alias("churn_probability"),
        F.expr("next_visits = 0 AS churned"),
    )


def fit_value(warehouse: Warehouse, visits: DataFrame, cutoff: date) -> None:
    """Fit and save the visit count and spend-per-visit models, whose product is the predicted spend."""
    with persisted(_build_training_set(visits, cutoff)) as training_df:
        run_concurrently(
            warehouse.spark,
            lambda: Regression.fit(
                VISITS, POISSON, ACTIVITY_FEATURES, training_df, col("next_visits")
            ).save(warehouse),
            lambda: _fit_basket_model(training_df.filter("next_spend > 0")).save(
                warehouse
            ),
        )


def score_value(warehouse: Warehouse, visits: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's predicted and actual spend for the horizon, and their spend in the previous horizon."""
    expected_visits = least(
        Regression.load(warehouse, VISITS).prediction(), lit(HORIZON_DAYS)
    )
    spend_per_visit = exp(Regression.load(warehouse, LOG_BASKET).prediction())
    return build_customer_features(visits, as_of).select(
        "customer_id",
        "past_spend",
        (expected_visits * spend_per_visit).alias("predicted_spend"),
        F.expr("next_spend AS actual_spend"),
    )


def _build_training_set(visits: DataFrame, cutoff: date) -> DataFrame:
    return build_customer_features(visits, cutoff - timedelta(days=HORIZON_DAYS))


def _fit_basket_model(buyers: DataFrame) -> Regression:
    """Fit a linear model of log spend per visit.

    The log transform dampens outliers but estimates the median. Adding half the residual variance
    to the intercept (the log-normal bias correction) gives the mean instead.
    """
    label = F.expr("ln(double(next_spend) / next_visits)")
    model = Regression.fit(LOG_BASKET, GAUSSIAN, BASKET_FEATURES, buyers, label)
    (variance,) = buyers.agg(var_pop(label - model.prediction())).first()
    return replace(
        model, intercept=round(model.intercept + (variance or 0.0) / 2, WEIGHT_DECIMALS)
    )
