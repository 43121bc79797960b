"""Session conversion and attribution of orders to preceding site activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, sequence, when

from tallyhouse.functions.money import is_refund
from tallyhouse.functions.times import seconds_between, time_bucket
from tallyhouse.operators.ordered import (
    as_of_join,
    previous_non_null,
    scan,
    preceding_sum,
)
from tallyhouse.operators.sessions import merge_spans, aggregate_time_buckets

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(hours=24)
LOOKBACK_WINDOW = timedelta(hours=1)


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep orders or actions with a non-null customer id and timestamp."""
    return df.filter("customer_id IS NOT NULL AND date_time IS NOT NULL")


def session_conversion(
    actions: DataFrame, orders: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize actions and count the non-refund orders from each session's start until `gap` after its end.

    Sessions are joined to orders on customer and time bucket of width `gap`. At most two of a customer's
    sessions overlap a bucket, so the join stays linear even for accounts with many sessions and orders.
    """
    session_columns = ["customer_id", "session_start", "session_end", "actions"]
    spans = aggregate_time_buckets(
        filter_attributable(actions),
        ["customer_id"],
        "date_time",
        gap,
        count("*").alias("actions"),
    )
    sessions = merge_spans(
        spans, ["customer_id"], gap, F.sum("actions").alias("actions")
    )
    cutoff_time = col("session_end") + lit(gap)
    session_buckets = sessions.withColumn(
        "slot",
        explode(
            sequence(time_bucket("session_start", gap), time_bucket(cutoff_time, gap))
        ),
    )

    checkouts = (
        filter_attributable(orders)
        .filter(~is_refund())
        .groupBy("customer_id", "date_time")
        .count()
    )
    candidates = session_buckets.join(
        checkouts.withColumn("slot", time_bucket("date_time", gap)),
        ["customer_id", "slot"],
        "left",
    )
    attributed_count = when(
        col("date_time").between(col("session_start"), cutoff_time), col("count")
    ).otherwise(0)
    return candidates.groupBy(*session_columns).agg(
        F.sum(attributed_count).alias("orders")
    )


def with_last_action(
    orders: DataFrame, actions: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join each order to the customer's latest action in the `lookback` window, with nulls if there is none."""
    matched = as_of_join(
        orders.select("uniq_id", "customer_id", "date_time"),
        actions.select("customer_id", "date_time", "row_no", "action_id"),
        ["customer_id"],
        "date_time",
        match="action",
        prefer=[col("action.row_no")],
    )
    action_in_window = when(
        col("date_time") - col("action.date_time") <= lit(lookback), col("action")
    )
    return matched.withColumn("action", action_in_window).select(
        "uniq_id",
        "customer_id",
        col("action.row_no").alias("action_row_no"),
        "action.action_id",
        seconds_between("action.date_time", "date_time").alias("seconds_before"),
    )


def with_lookback_actions(
    orders: DataFrame, actions: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Return each attributable order with the action count and latest action time in its `lookback` window.

    Each action emits +1 when it occurs and -1 when it leaves the window. A running sum per customer
    then gives the count at each order, which avoids a range join between orders and actions.
    """
    deltas = actions.withColumn("expiry", col("date_time") + lit(lookback)).selectExpr(
        "customer_id",
        "stack(2, date_time, 1, expiry, -1) AS (date_time, change)",
        "string(row_no) AS uniq_id",
    )
    events = orders.selectExpr(
        "customer_id", "date_time", "0 AS change", "uniq_id"
    ).union(deltas)
    running_totals = scan(
        events,
        ["customer_id"],
        ["date_time", desc("change"), "uniq_id"],
        actions=preceding_sum(col("change")),
        last_time=previous_non_null(expr("IF(change = 1, date_time, NULL)")),
    )
    return running_totals.filter("change = 0").selectExpr(
        "uniq_id",
        "customer_id",
        "date_time",
        "actions",
        "IF(actions > 0, last_time, NULL) AS last_action_time",
    )
