"""Detect data drift between an increment and the order history, such as a currency or time zone change.

A currency or unit change shifts the mean log price or quantity. A time zone change shifts the
circular mean of checkout times. Both shifts are compared with their standard errors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, expr, lit

from tallyhouse.operators.picking import prefilter_ids
from tallyhouse.operators.skew import spread_join

# Shifts tolerated regardless of statistical significance: about 3% in price or quantity, and 15 minutes.
DRIFT_THRESHOLDS = {"price": 0.03, "quantity": 0.03, "time_of_day": 0.25}
STANDARD_ERRORS = 3

_HOURS_PER_RADIAN = "12 / pi()"


def feature_drift(
    increments: DataFrame,
    history: DataFrame,
    thresholds: Mapping[str, float] = DRIFT_THRESHOLDS,
) -> DataFrame:
    """Compute `observations`, the `shift` from `history` and its `standard_error` per `batch_date` and feature.

    For `price` and `quantity`, the shift is the log ratio of the geometric means of positive values.
    For `time_of_day`, it is in hours from -12 to 12. A feature has `drifted` if its absolute shift exceeds
    its threshold by more than `STANDARD_ERRORS` standard errors. Features missing from either side are
    excluded, as are increment orders that already appear in the history.
    """
    new_orders = spread_join(
        increments,
        prefilter_ids(history, "uniq_id", increments).distinct(),
        ["uniq_id"],
        "left_anti",
    )
    baseline = _feature_means(history)
    baseline = baseline.toDF(
        "feature", *(f"usual_{name}" for name in baseline.columns[1:])
    )
    angle_shift = "atan2(y * usual_x - x * usual_y, x * usual_x + y * usual_y)"
    # Under the null hypothesis of no drift, observations have the same variance as the history.
    time_stddev = (
        f"try_divide(sqrt(0.5), hypot(usual_x, usual_y)) * {_HOURS_PER_RADIAN}"
    )
    stddev = f"IF(y IS NULL, sqrt(usual_variance), {time_stddev})"
    joined = _feature_means(new_orders, "batch_date").join(
        broadcast(baseline), "feature"
    )
    shifts = joined.selectExpr(
        "batch_date",
        "feature",
        "observations",
        f"IF(y IS NULL, x - usual_x, {angle_shift} * {_HOURS_PER_RADIAN}) AS shift",
        f"{stddev} * sqrt(1 / observations + 1 / usual_observations) AS standard_error",
    )
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )
    has_drifted = F.abs("shift") > threshold_map[
        col("feature")
    ] + STANDARD_ERRORS * col("standard_error")
    rounded_metrics = {name: F.round(name, 6) for name in ("shift", "standard_error")}
    return shifts.withColumns(
        {**rounded_metrics, "drifted": has_drifted.eqNullSafe(True)}
    )


def _feature_means(orders: DataFrame, *group_columns: str) -> DataFrame:
    """Compute each feature's mean log as `x`, or for time of day the mean vector (`x`, `y`) of unit circle points."""
    log_values = orders.selectExpr(
        *group_columns,
        "stack(2, 'price', ln(payment_amount), 'quantity', ln(quantity)) AS (feature, x)",
        "double(NULL) AS y",
    )
    # The line items of a checkout share a timestamp, so they count as one observation.
    checkouts = orders.select(*group_columns, "customer_id", "date_time").distinct()
    angle = f"(hour(date_time) + minute(date_time) / 60) / ({_HOURS_PER_RADIAN})"
    points = log_values.union(
        checkouts.selectExpr(
            *group_columns, "'time_of_day'", f"cos({angle})", f"sin({angle})"
        )
    )
    aggregations = [
        "count(*) AS observations",
        "avg(x) AS x",
        "avg(y) AS y",
        "var_pop(x) AS variance",
    ]
    return (
        points.filter("x IS NOT NULL")
        .groupBy(*group_columns, "feature")
        .agg(*map(expr, aggregations))
    )
