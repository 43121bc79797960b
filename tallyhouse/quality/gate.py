"""Strict quality gate that rejects a whole delivery where a normal load would quarantine individual rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, greatest

from tallyhouse.errors import BatchRefused
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.plans.dimensions import CUSTOMER, ITEM, Dimension
from tallyhouse.plans.sales import DAY_KEY, is_due
from tallyhouse.plans.staging import (
    REPEATED,
    classify_rows,
    dedup_key,
    length_rules,
    null_rules,
)
from tallyhouse.schemas import ORDERS, Feed
from tallyhouse.scratch import materialize

BATCH_KEY = ["delivery", "batch_date"]
VIOLATION_COLUMNS = [
    "null_rows",
    "overlong_rows",
    "name_conflicts",
    "key_conflicts",
    "no_calendar_rows",
]


def evaluate_quality_gate(
    orders: DataFrame, calendar: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per delivery with violation counts by type, marked `accepted` if all are zero.

    Each delivery is validated independently against the stored dimensions. Duplicate ids are not
    violations: only the first occurrence of each is checked.
    """
    flagged = with_date_id(orders, calendar).withColumns(
        {
            "is_due": is_due(),
            "null_rows": expr(" OR ".join(null_rules(ORDERS).values())),
            "overlong_rows": expr(" OR ".join(length_rules(ORDERS).values())),
            "no_calendar_rows": is_due()
            & expr("sale_day IS NOT NULL AND date_id IS NULL"),
        }
    )
    row_check_columns = [*BATCH_KEY, "null_rows", "overlong_rows", "no_calendar_rows"]
    first_rows = first_row_per_group(flagged, dedup_key(ORDERS), ["row_no"])
    deduplicated = materialize(
        first_rows.select(
            *row_check_columns, "is_due", *DAY_KEY, *CUSTOMER.names, *ITEM.names
        )
    )
    violations = [
        deduplicated.select(row_check_columns),
        _name_conflicts(deduplicated, CUSTOMER, customers),
        _name_conflicts(deduplicated, ITEM, items),
        _key_conflicts(deduplicated),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            violations,
        )
        .groupBy(*BATCH_KEY)
        .agg(*(count_if(column).alias(column) for column in VIOLATION_COLUMNS))
        .withColumn("accepted", greatest(*VIOLATION_COLUMNS) == 0)
    )


def require_clean(
    orders: DataFrame, calendar: DataFrame, customers: DataFrame, items: DataFrame
) -> None:
    """Raise `BatchRefused` if any delivery in `orders` has a violation or a malformed line."""
    if "reason" in orders.columns and (
        malformed := orders.filter("reason IS NOT NULL").first()
    ):
        raise BatchRefused(
            f"{malformed.delivery}: {malformed.reason} in {malformed.file_name}"
        )
    if (
        rejected := evaluate_quality_gate(orders, calendar, customers, items)
        .filter("NOT accepted")
        .orderBy("delivery")
        .first()
    ):
        summary = ", ".join(
            f"{rejected[column]} {column}"
            for column in VIOLATION_COLUMNS
            if rejected[column]
        )
        raise BatchRefused(f"{rejected.delivery}: {summary}")


def require_stageable(df: DataFrame, feed: Feed) -> None:
    """Raise `BatchRefused` if staging would reject any row of `df` for a reason other than being a duplicate."""
    if rejected := classify_rows(df, feed).filter(col("reason") != REPEATED).first():
        raise BatchRefused(f"{rejected.delivery}: {rejected.reason} in {feed.name}")


def _name_conflicts(
    orders: DataFrame, dimension: Dimension, stored: DataFrame
) -> DataFrame:
    """Return one row per new dimension member with conflicting names within a delivery."""
    id_column = dimension.id_column
    name_variants = (
        orders.select(*BATCH_KEY, id_column, *dimension.names)
        .dropna(subset=id_column)
        .distinct()
    )
    conflicts = name_variants.groupBy(*BATCH_KEY, id_column).count().filter("count > 1")
    return conflicts.join(stored, id_column, "left_anti").selectExpr(
        *BATCH_KEY, "true AS name_conflicts"
    )


def _key_conflicts(orders: DataFrame) -> DataFrame:
    """Return one row per sale key shared by multiple orders within a delivery."""
    conflicts = (
        orders.filter("is_due")
        .dropna(subset=DAY_KEY)
        .groupBy(*BATCH_KEY, *DAY_KEY)
        .count()
        .filter("count > 1")
    )
    return conflicts.selectExpr(*BATCH_KEY, "true AS key_conflicts")
