"""Top-down forecast of weekly demand per item.

Most items' sales are too sparse to fit an individual trend. Total weekly units are forecast instead,
then allocated by each item's exponentially smoothed share, which is unaffected by a seasonal peak.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, lit

from tallyhouse.functions.money import units
from tallyhouse.functions.times import explode_date_range, week_start
from tallyhouse.models.store import read_model_table
from tallyhouse.schemas import Table
from tallyhouse.session import persisted
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

SUNDAY = 6
# The last weeks before the cutoff set the forecast level and serve as the holdout for selecting the decay.
RECENT_WEEKS = 4
# Candidate weekly decay factors for exponential smoothing.
DECAYS = (0.1, 0.5, 0.8, 0.9, 0.97)

ITEM_DEMAND = Table(
    "models",
    "item_demand",
    {"item_id": "bigint", "weekly_units": "double"},
    key=("item_id",),
)


def weekly_units(purchases: DataFrame) -> DataFrame:
    """Aggregate `units` by item and `week_start`. Weeks without purchases are omitted."""
    return purchases.groupBy("item_id", week_start("sale_day").alias("week_start")).agg(
        units().alias("units")
    )


def fit_demand(warehouse: Warehouse, weekly_sales: DataFrame, cutoff: date) -> None:
    """Estimate and save the weekly units of every item with sales up to `cutoff`, which must be a Sunday."""
    age = datediff(lit(_monday_after(cutoff)), "week_start") / 7 - 1
    history = weekly_sales.select(
        "item_id", age.alias("age"), expr("greatest(double(units), 0) AS units")
    ).filter("age >= 0")
    item_stats = history.groupBy("item_id").agg(
        array(
            *(expr(f"sum(IF(age = {week}, units, 0))") for week in range(RECENT_WEEKS))
        ).alias("recent"),
        array(*(expr(_decayed_sum_sql(decay, RECENT_WEEKS)) for decay in DECAYS)).alias(
            "held_back"
        ),
        array(*(expr(_decayed_sum_sql(decay, 0)) for decay in DECAYS)).alias(
            "smoothed"
        ),
    )
    with persisted(item_stats):
        recent_totals, training_totals, smoothed_totals = item_stats.select(
            _elementwise_sum("recent", RECENT_WEEKS),
            _elementwise_sum("held_back", len(DECAYS)),
            _elementwise_sum("smoothed", len(DECAYS)),
        ).first()
        best_index = _best_decay_index(item_stats, training_totals, sum(recent_totals))
        level = median(recent_totals) or sum(recent_totals) / RECENT_WEEKS
        log.info(
            "%s: %.0f units a week, shares decaying by %s",
            ITEM_DEMAND,
            level,
            DECAYS[best_index],
        )
        expected_units = F.round(
            col("smoothed")[best_index] * _ratio(level, smoothed_totals[best_index]), 6
        )
        warehouse.replace(
            ITEM_DEMAND, item_stats.withColumn("weekly_units", expected_units)
        )


def forecast_demand(
    warehouse: Warehouse, weekly_sales: DataFrame, cutoff: date, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual units for each item in the saved model over the `horizon` weeks after `cutoff`."""
    first_week = _monday_after(cutoff)
    last_week = first_week + timedelta(weeks=horizon - 1)
    forecasts = read_model_table(warehouse, ITEM_DEMAND).select(
        "item_id",
        explode_date_range(lit(first_week), lit(last_week), 7).alias("week_start"),
        expr("weekly_units AS forecast_units"),
    )
    actuals = weekly_sales.filter(
        col("week_start").between(first_week, last_week)
    ).withColumnRenamed("units", "actual_units")
    return forecasts.join(actuals, ["item_id", "week_start"], "left").fillna(
        {"actual_units": 0}
    )


def _best_decay_index(
    item_stats: DataFrame, training_totals: Sequence[float], recent_total: float
) -> int:
    """Return the index of the decay factor whose item shares minimize absolute error on the holdout weeks."""
    actual_units = sum(col("recent")[week] for week in range(RECENT_WEEKS))
    predictions = [
        col("held_back")[i] * _ratio(recent_total, total)
        for i, total in enumerate(training_totals)
    ]
    errors = item_stats.select(
        [F.sum(F.abs(prediction - actual_units)) for prediction in predictions]
    ).first()
    return min(range(len(DECAYS)), key=lambda i: (round(errors[i] or 0.0, 3), -i))


def _decayed_sum_sql(decay: float, weeks_ago: int) -> str:
    return f"sum(IF(age >= {weeks_ago}, units * pow({decay}, age - {weeks_ago}), 0))"


def _elementwise_sum(array_col: str, size: int) -> Column:
    return array([expr(f"coalesce(sum({array_col}[{i}]), 0)") for i in range(size)])


def _ratio(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def _monday_after(cutoff: date) -> date:
    if cutoff.weekday() != SUNDAY:
        raise ValueError(f"the cutoff must end a week, but {cutoff} is no Sunday")
    return cutoff + timedelta(days=1)
