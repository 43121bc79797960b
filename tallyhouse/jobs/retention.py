"""Jobs that populate the retention mart from the sales fact."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.times import TUESDAY
from tallyhouse.plans.retention import daily_retention, periods
from tallyhouse.quality.constraints import (
    find_key_violations,
    find_foreign_key_violations,
    enforce_constraints,
    summarize_violations,
)
from tallyhouse.schemas import CALENDAR, ITEMS, RETENTION, SALES
from tallyhouse.scratch import materialize_with, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source of the sales, calendar and item tables. None means the target warehouse.
Mart = Warehouse | Dataset | None


@dataclass(frozen=True)
class RetentionReport:
    """Counts of upserted rows and of their items missing from the item dimension. Unmatched rows are kept."""

    rows: int = 0
    unknown_items: int = 0


def run_retention(
    warehouse: Warehouse,
    business_date: date,
    weekday: int | None = TUESDAY,
    mart: Mart = None,
) -> RetentionReport:
    """Upsert the figures of one business date, if it falls on `weekday` or that is None.

    Rows are keyed by week, so a later day of a week replaces the figures of the items that it sold.
    """
    if weekday not in (None, business_date.weekday()):
        log.info("%s is not the retention mart's weekday", business_date)
        return RetentionReport()
    return refresh_retention(warehouse, [business_date], mart)


def refresh_retention(
    warehouse: Warehouse, days: Collection[date], mart: Mart = None
) -> RetentionReport:
    """Upsert retention metrics for `days` in one pass. Each day must be in a different week."""
    return (
        _upsert_days(warehouse, col("date_actual").isin(list(days)), mart)
        if days
        else RetentionReport()
    )


def backfill_retention(
    warehouse: Warehouse, weekday: int = TUESDAY, mart: Mart = None
) -> RetentionReport:
    """Upsert retention metrics for every `weekday` in the sales history in one pass."""
    return _upsert_days(warehouse, F.weekday("date_actual") == weekday, mart)


def _upsert_days(
    warehouse: Warehouse, date_filter: Column, mart: Mart
) -> RetentionReport:
    mart = mart or warehouse
    warehouse.recover(SALES)
    days = mart.read(CALENDAR).filter(date_filter)
    period_rows = periods(days).collect()
    with scratch_scope(warehouse.spark):
        retention_plan = daily_retention(
            mart.read(SALES, [period.date_id for period in period_rows]), days
        )
        retention, stats = materialize_with(retention_plan, rows="count(*)")
        item_violations, _ = run_concurrently(
            warehouse.spark,
            lambda: summarize_violations(
                find_foreign_key_violations(
                    retention, {"item_id": mart.read(ITEMS)}, RETENTION.name
                )
            ),
            lambda: enforce_constraints(
                find_key_violations(retention, RETENTION.key, RETENTION.name)
            ),
        )
        warehouse.upsert(
            RETENTION, {period.period_name for period in period_rows}, retention
        )
    for summary in item_violations:
        log.warning("%s", summary)
    log.info("%s: %d rows", RETENTION, stats["rows"])
    return RetentionReport(
        stats["rows"], sum(summary.violations for summary in item_violations)
    )
