"""Refund probability model for purchases, based on historical item and customer refund rates."""

from __future__ import annotations

from datetime import date, timedelta
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from tallyhouse.models.regression import BINOMIAL, Regression
from tallyhouse.operators.skew import spread_join
from tallyhouse.plans.sales import purchases
from tallyhouse.schemas import Table
from tallyhouse.scratch import materialize
from tallyhouse.warehouse import Warehouse

REFUND_WINDOW = timedelta(days=30)
# The regression trains on the latest labeled purchases, using risk encodings computed from earlier ones.
# Encodings that included a purchase's own label would leak the target and overstate their predictive power.
HOLDOUT_PERIOD = timedelta(days=60)
# Each encoding is smoothed with this many pseudo-purchases at the global refund rate.
PRIOR_PURCHASES = 20

ENTITY_COLUMNS = ["item_id", "customer_id"]
PURCHASE_FEATURES = {
    "log_price": "ln(1 + payment_amount)",
    "log_quantity": "ln(1 + greatest(double(quantity), 0))",
}

# Refund log-odds per item or customer minus the global log-odds, with and without the holdout period.
RISK_ENCODINGS = Table(
    "models",
    "refund_track_records",
    {
        "member_id": "bigint",
        "risk": "double",
        "earlier_risk": "double",
        "subject": "string",
    },
    key=("subject", "member_id"),
    partition="subject",
)
MODEL_NAME = "refund_risk"


def label_purchases(sales: DataFrame, end_date: date) -> DataFrame:
    """Label purchases up to `end_date` as `refunded` if the customer got a refund for that item within the window.

    Refunds are aggregated per customer and item into a set of dates, whose size is bounded by the
    date range, so each purchase joins to at most one row regardless of the number of refunds.
    """
    join_keys = ["customer_id", "item_id"]
    refunds = sales.filter("payment_amount < 0").filter(
        col("sale_day") <= end_date + REFUND_WINDOW
    )
    refund_days = materialize(
        refunds.groupBy(*join_keys).agg(collect_set("sale_day").alias("refund_days"))
    )
    purchases_df = purchases(sales).filter(col("sale_day") <= end_date)
    in_window = f"exists(refund_days, day -> datediff(day, sale_day) BETWEEN 0 AND {REFUND_WINDOW.days})"
    return spread_join(purchases_df, refund_days, join_keys).selectExpr(
        "id",
        "sale_day",
        *join_keys,
        "quantity",
        "payment_amount",
        f"{in_window} IS TRUE AS refunded",
    )


def fit_refund_risk(warehouse: Warehouse, sales: DataFrame, cutoff: date) -> None:
    """Fit and save risk encodings and a logistic regression, using purchases whose refund window closed by `cutoff`."""
    end_date = cutoff - REFUND_WINDOW
    labeled_df = label_purchases(sales, end_date).withColumn(
        "is_earlier", col("sale_day") <= end_date - HOLDOUT_PERIOD
    )
    labeled_df = materialize(labeled_df.drop("sale_day"))
    (base_rate,) = labeled_df.selectExpr(
        "(count_if(refunded) + 1) / (count(*) + 2)"
    ).first()
    warehouse.replace(RISK_ENCODINGS, _compute_risk_encodings(labeled_df, base_rate))

    features = [
        *(f"{entity_col}_risk" for entity_col in ENTITY_COLUMNS),
        *PURCHASE_FEATURES,
    ]
    training_df = _with_features(
        warehouse, labeled_df.filter("NOT is_earlier"), "earlier_risk"
    )
    Regression.fit(MODEL_NAME, BINOMIAL, features, training_df, col("refunded")).save(
        warehouse
    )


def score_refund_risk(
    warehouse: Warehouse, sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the `refund_probability` and observed `refunded` label of each purchase from `start_date` to `end_date`."""
    probability = Regression.load(warehouse, MODEL_NAME).prediction()
    labeled_df = materialize(
        label_purchases(sales.filter(col("sale_day") >= start_date), end_date)
    )
    return _with_features(warehouse, labeled_df, "risk").select(
        "id", probability.alias("refund_probability"), "refunded"
    )


def _compute_risk_encodings(labeled_df: DataFrame, base_rate: float) -> DataFrame:
    def build_risk_sql(condition: str) -> str:
        refunded = (
            f"count_if({condition} AND refunded) + {PRIOR_PURCHASES * base_rate}D"
        )
        not_refunded = f"count_if({condition} AND NOT refunded) + {PRIOR_PURCHASES * (1 - base_rate)}D"
        return f"ln(({refunded}) / ({not_refunded})) - ({_log_odds(base_rate)}D)"

    return (
        labeled_df.unpivot(
            ["refunded", "is_earlier"], ENTITY_COLUMNS, "subject", "member_id"
        )
        .groupBy("subject", "member_id")
        .agg(
            F.expr(f"{build_risk_sql('true')} AS risk"),
            F.expr(f"{build_risk_sql('is_earlier')} AS earlier_risk"),
        )
    )


def _with_features(
    warehouse: Warehouse, purchases_df: DataFrame, risk_col: str
) -> DataFrame:
    features_df = purchases_df
    for entity_col in ENTITY_COLUMNS:
        feature = f"{entity_col}_risk"
        encodings = warehouse.read(RISK_ENCODINGS, [entity_col]).selectExpr(
            f"member_id AS {entity_col}", f"{risk_col} AS {feature}"
        )
        features_df = spread_join(
            features_df, encodings, [entity_col], keys_like=purchases_df
        ).fillna({feature: 0.0})
    return features_df.withColumns(
        {name: F.expr(expr) for name, expr in PURCHASE_FEATURES.items()}
    )


def _log_odds(rate: float) -> float:
    return log(rate / (1 - rate))
