"""Catching up a range of business dates, oldest first, and resuming after a stop."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import batched

from pyspark.sql.functions import col, max_by

from tallyhouse.errors import DataError, EmptyDelivery
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.loads import DEFAULT_OPTIONS, LoadOptions, load
from tallyhouse.schemas import LOAD_LOG
from tallyhouse.sources import Deliveries, open_deliveries
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"


@dataclass(frozen=True)
class DateOutcome:
    """How a business date's run ended. `error` names the kind of `DataError` if it failed."""

    business_date: date
    outcome: str
    error: str | None = None
    detail: str | None = None


def last_week(today: date) -> tuple[date, date]:
    """The first and last of the seven business dates before `today`."""
    return today - timedelta(days=7), today - timedelta(days=1)


def run_backfill(
    warehouse: Warehouse,
    input_dir: str,
    first: date,
    last: date,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    days_per_run: int = 1,
    reload: bool = False,
) -> list[DateOutcome]:
    """Load the increments from `first` to `last` and return the outcome of each date attempted.

    Every outcome is written to `ops.load_log`. Dates logged as loaded are skipped unless `reload`
    is set, so rerunning an interrupted backfill resumes it. A data error, including an empty
    increment, fails only the affected date. Any other error aborts the backfill.

    Setting `days_per_run` above 1 loads that many consecutive dates per batch. The resulting mart
    is the same, but the dimensions are read once per batch instead of once per date.
    """
    deliveries = open_deliveries(warehouse.spark, input_dir)
    completed_dates = set() if reload else loaded_dates(warehouse, first, last)
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    outcomes = []
    for batch_dates in batched(
        (day for day in days if day not in completed_dates), days_per_run
    ):
        batch_outcomes = _load_dates(warehouse, deliveries, batch_dates, options)
        records = [(*astuple(outcome), datetime.now(UTC)) for outcome in batch_outcomes]
        warehouse.append(
            LOAD_LOG, create_literal_df(warehouse.spark, LOAD_LOG.columns, records)
        )
        for outcome in batch_outcomes:
            log.info(
                "%s: %s %s",
                outcome.business_date,
                outcome.outcome,
                outcome.detail or "",
            )
        outcomes += batch_outcomes
    return outcomes


def loaded_dates(warehouse: Warehouse, first: date, last: date) -> set[date]:
    """Return the dates from `first` to `last` whose latest load succeeded."""
    load_log_df = warehouse.read(LOAD_LOG).filter(
        col("business_date").between(first, last)
    )
    latest_outcomes_df = load_log_df.groupBy("business_date").agg(
        max_by("outcome", "logged_at").alias("outcome")
    )
    return {
        row.business_date
        for row in latest_outcomes_df.collect()
        if row.outcome == LOADED
    }


def _load_dates(
    warehouse: Warehouse,
    deliveries: Deliveries,
    days: Sequence[date],
    options: LoadOptions,
) -> list[DateOutcome]:
    try:
        completed_dates = load(
            warehouse, deliveries, options, days=days
        ).business_dates()
    except DataError as error:
        if len(days) == 1 or isinstance(error, EmptyDelivery):
            return [_failed_outcome(day, error) for day in days]
        return [
            outcome
            for day in days
            for outcome in _load_dates(warehouse, deliveries, [day], options)
        ]
    return [
        (
            DateOutcome(day, LOADED)
            if day in completed_dates
            else _failed_outcome(day, EmptyDelivery())
        )
        for day in days
    ]


def _failed_outcome(day: date, error: DataError) -> DateOutcome:
    return DateOutcome(day, FAILED, type(error).__name__, str(error))
