"""Sessionize the activity stream and count each streamed order's actions within its lookback window."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import units
from tallyhouse.functions.times import day_of, distinct_dates_sql, parse_dates
from tallyhouse.operators.sessions import merge_spans, aggregate_time_buckets
from tallyhouse.operators.skew import spread_join
from tallyhouse.reports.activity import (
    SESSION_GAP,
    filter_attributable,
    with_lookback_actions,
)
from tallyhouse.schemas import Table
from tallyhouse.scratch import materialize, materialize_with
from tallyhouse.streaming.feeds import start_job
from tallyhouse.warehouse import Update, Warehouse

# Both the session gap and the order lookback window are shorter than this.
ONE_DAY = timedelta(days=1)

SESSIONS = Table(
    "reports",
    "sessions",
    {
        "customer_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "actions": "bigint",
        "units": "bigint",
        "end_day": "date",
    },
    key=("customer_id", "session_start"),
    partition="end_day",
)
ACTION_TIMES = Table(
    "ops",
    "action_times",
    {
        "row_no": "bigint",
        "customer_id": "bigint",
        "date_time": "timestamp_ntz",
        "day": "date",
    },
    key=("row_no",),
    partition="day",
)
ORDER_LEAD_UPS = Table(
    "reports",
    "order_lead_ups",
    {
        "uniq_id": "string",
        "customer_id": "bigint",
        "actions": "bigint",
        "last_action_time": "timestamp_ntz",
        "date_time": "timestamp_ntz",
        "day": "date",
    },
    key=("uniq_id",),
    partition="day",
)


def start_sessions(
    warehouse: Warehouse, actions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a job that maintains `SESSIONS`, including open ones. A late action can extend a session or merge two."""
    return start_job(
        warehouse,
        "sessions",
        actions.drop("batch_date", "action_id"),
        _merge_sessions,
        every,
    )


def start_lead_ups(
    warehouse: Warehouse,
    orders: DataFrame,
    actions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `ORDER_LEAD_UPS`, the action count in the hour before each order, regardless of arrival order."""
    columns = ["row_no", "uniq_id", "customer_id", "date_time"]
    events = orders.selectExpr("true AS is_order", *columns).union(
        actions.selectExpr("false AS is_order", *columns)
    )
    return start_job(
        warehouse,
        "lead-ups",
        events,
        _recount_lookback_actions,
        every,
        within=["is_order"],
    )


def _merge_sessions(warehouse: Warehouse, batch: DataFrame, name: str) -> None:
    actions = filter_attributable(batch.filter("is_first"))
    measures = count("*").alias("actions"), units().alias("units")
    spans = aggregate_time_buckets(
        actions, ["customer_id"], "date_time", SESSION_GAP, *measures
    )
    spans, stats = materialize_with(
        spans, days=distinct_dates_sql("date(session_start)")
    )

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        sums = (F.sum(measure).alias(measure) for measure in ("actions", "units"))
        sessions = merge_spans(
            spans.unionByName(existing.drop("end_day")),
            ["customer_id"],
            SESSION_GAP,
            *sums,
        )
        return sessions.withColumn("end_day", day_of("session_end"))

    warehouse.recover(SESSIONS)
    customers = materialize(spans.select("customer_id").distinct())
    days = _candidate_session_end_days(warehouse, customers, parse_dates(stats["days"]))
    warehouse.rewrite(
        SESSIONS,
        days,
        _restrict_update_to_customers(customers, merge_with_existing),
        name,
    )


def _restrict_update_to_customers(customers: DataFrame, update: Update) -> Update:
    """Wrap `update` so that it applies only to the existing rows of `customers`, leaving other rows unchanged."""

    def apply_update(df: DataFrame) -> DataFrame:
        matched, unmatched = (
            spread_join(df, customers, ["customer_id"], how)
            for how in ("left_semi", "left_anti")
        )
        return update(matched).unionByName(unmatched)

    return apply_update


def _candidate_session_end_days(
    warehouse: Warehouse, customers: DataFrame, action_days: set[date]
) -> set[date]:
    """Return the possible end dates for sessions of `customers` that include an action on one of `action_days`."""
    if not action_days:
        return set()
    first_day = min(action_days)
    candidate_days = [
        day
        for day in parse_dates(warehouse.partitions(SESSIONS))
        if first_day - day <= ONE_DAY
    ]
    if not candidate_days:
        return action_days
    customer_sessions = spread_join(
        warehouse.read(SESSIONS, candidate_days),
        customers,
        ["customer_id"],
        "left_semi",
    )
    by_end = customer_sessions.groupBy(expr("string(end_day)"))
    spans = (
        map(date.fromisoformat, row)
        for row in by_end.agg(expr("string(date(min(session_start)))")).collect()
    )
    affected_days = {
        end
        for end, start in spans
        if any(max(start - day, day - end) <= ONE_DAY for day in action_days)
    }
    return action_days | affected_days


def _recount_lookback_actions(
    warehouse: Warehouse, batch: DataFrame, name: str
) -> None:
    events, stats = materialize_with(
        filter_attributable(batch.filter("is_first")).withColumn("day", day_of()),
        order_days=distinct_dates_sql("IF(is_order, day, NULL)"),
        action_days=distinct_dates_sql("IF(is_order, NULL, day)"),
        first_action="min(IF(is_order, NULL, row_no))",
    )
    action_days = parse_dates(stats["action_days"])
    if action_days:
        # Existing rows match this filter only on a replay, so Parquet statistics prune nearly every file.
        existing = warehouse.read(ACTION_TIMES, action_days).filter(
            col("row_no") >= stats["first_action"]
        )
        warehouse.append(
            ACTION_TIMES,
            events.filter("NOT is_order").join(existing, "row_no", "left_anti"),
            action_days,
        )

    warehouse.recover(ORDER_LEAD_UPS)
    existing_days = parse_dates(warehouse.partitions(ORDER_LEAD_UPS))
    days = parse_dates(stats["order_days"]) | {
        day for day in existing_days if action_days & _lookback_days(day)
    }
    customers = materialize(events.select("customer_id").distinct())

    def recount_actions(existing: DataFrame) -> DataFrame:
        columns = ["uniq_id", "customer_id", "date_time"]
        orders = existing.select(columns).union(
            events.filter("is_order").select(columns)
        )
        actions = warehouse.read(
            ACTION_TIMES,
            {lookback_day for day in days for lookback_day in _lookback_days(day)},
        )
        customer_actions = spread_join(actions, customers, ["customer_id"], "left_semi")
        return with_lookback_actions(orders, customer_actions).withColumn(
            "day", day_of()
        )

    warehouse.rewrite(
        ORDER_LEAD_UPS,
        days,
        _restrict_update_to_customers(customers, recount_actions),
        name,
    )


def _lookback_days(day: date) -> set[date]:
    """Return the dates that the lookback window of an order placed on `day` can overlap."""
    return {day, max(day, date.min + ONE_DAY) - ONE_DAY}
