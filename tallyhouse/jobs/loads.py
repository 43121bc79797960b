"""Load jobs that stage deliveries, then update the dimensions, the sales fact and the retention mart.

The full load, daily increment and full rebuild run the same job on different deliveries.
Loading several deliveries in one batch produces the same mart as loading them sequentially.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import (
    BatchRefused,
    DataError,
    EmptyDelivery,
    IncompleteDelivery,
    Stopped,
)
from tallyhouse.functions.times import TUESDAY
from tallyhouse.jobs.mart import (
    DimensionInserts,
    validate_existing_sales,
    check_mart,
    judge_sales,
    load_dimensions,
    load_sales,
)
from tallyhouse.jobs.retention import RetentionReport, refresh_retention
from tallyhouse.jobs.staging import DeliveryBatch, StagingReport, stage_feed
from tallyhouse.plans.staging import with_lot_partition
from tallyhouse.quality.gate import require_clean, require_stageable
from tallyhouse.schemas import (
    CALENDAR,
    CUSTOMERS,
    DELIVERY_FILES,
    EXPORT,
    FEEDS,
    INCREMENT,
    INCREMENT_ORDERS,
    ITEMS,
    ORDERS,
    Feed,
)
from tallyhouse.scratch import materialize_with, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources import Deliveries, open_deliveries
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass
class LoadReport:
    """Load metrics, updated as the steps complete."""

    staging: dict[str, StagingReport] = field(default_factory=dict)
    dimensions: dict[str, DimensionInserts] = field(default_factory=dict)
    sales: Counter[str] = field(default_factory=Counter)
    retention: RetentionReport = field(default_factory=RetentionReport)
    missing_files: int = 0

    def business_dates(self) -> set[date]:
        """Return the business dates of the increments whose orders have been staged."""
        return (
            self.staging[ORDERS.name].business_dates
            if ORDERS.name in self.staging
            else set()
        )


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    strict: reject a delivery that fails any validation before writing, instead of quarantining invalid rows.
    allow_empty: continue when there are no orders. Otherwise this is treated as a missing delivery or wrong folder.
    allow_incomplete: only warn about missing files. Otherwise the load fails after loading the available files.
    keep_staging: keep other deliveries in staging. Otherwise it holds only this load's deliveries.
    side_feeds: feeds to stage in addition to the orders. The mart does not read them.
    retention_weekday: the weekday (Monday = 0) whose increments also refresh the retention mart.
    retries, retry_delay: the maximum retries for a failed step, and the delay between attempts in seconds.
    before_step: called with the step name and report before each attempt. It may raise `Stopped`.
    """

    strict: bool = False
    allow_empty: bool = False
    allow_incomplete: bool = False
    keep_staging: bool = False
    side_feeds: Sequence[Feed] = tuple(feed for feed in FEEDS if feed is not ORDERS)
    retention_weekday: int = TUESDAY
    retries: int = 2
    retry_delay: float = 5.0
    before_step: Callable[[str, LoadReport], None] | None = None


DEFAULT_OPTIONS = LoadOptions()


def run_full_load(
    warehouse: Warehouse,
    input_folder: str,
    run_id: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load the history export, upserting each order into the sales fact under its order date."""
    deliveries = open_deliveries(warehouse.spark, input_folder, run_id)
    return load(warehouse, deliveries, options, source=EXPORT)


def run_increment(
    warehouse: Warehouse,
    input_folder: str,
    business_date: date,
    run_id: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load one business date: all its orders feed the dimensions, those placed on that date the fact."""
    deliveries = open_deliveries(warehouse.spark, input_folder, run_id, business_date)
    return load(warehouse, deliveries, options, days=[business_date])


def run_rebuild(
    warehouse: Warehouse, input_folder: str, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadReport:
    """Load all deliveries in `input_folder` in one pass, staging each separately, then validate the whole mart."""
    report = load(
        warehouse,
        open_deliveries(warehouse.spark, input_folder),
        replace(options, keep_staging=True),
    )
    check_mart(warehouse)
    return report


def load(
    warehouse: Warehouse,
    deliveries: Deliveries,
    options: LoadOptions = DEFAULT_OPTIONS,
    source: str | None = None,
    days: Collection[date] | None = None,
) -> LoadReport:
    """Load `deliveries`, optionally filtered to one `source` or to the increments for `days`.

    If there are no orders, staging is left empty and `EmptyDelivery` is raised. A strict load may raise
    `BatchRefused`. Neither case modifies the mart. Missing files are recorded in `DELIVERY_FILES`
    and raise `IncompleteDelivery`, but only after the available files are loaded.
    """
    report = LoadReport()
    feeds = [ORDERS, *options.side_feeds]
    run_step = partial(_run_step, options, report)
    read = partial(deliveries.rows, source=source, days=days)

    def stage(feed: Feed, batch: DeliveryBatch, df: DataFrame | None = None) -> None:
        df = read(feed) if df is None else df
        _, report.staging[feed.name] = stage_feed(
            warehouse, feed, df, batch, alone=not options.keep_staging
        )

    def load_mart(orders: DataFrame, batch: DeliveryBatch) -> None:
        run_step("staging", partial(stage, ORDERS, batch, orders))
        staged_orders = batch.read(warehouse, ORDERS.staging)
        increment_orders = (
            None
            if source == EXPORT
            else staged_orders.filter(col("source") == INCREMENT)
        )
        report.dimensions, classified_sales, _ = run_concurrently(
            warehouse.spark,
            partial(
                run_step,
                "dimensions",
                partial(load_dimensions, warehouse, staged_orders, batch),
            ),
            partial(
                run_step,
                "judging",
                partial(
                    judge_sales,
                    warehouse,
                    staged_orders,
                    report.staging[ORDERS.name].staged,
                ),
            ),
            partial(
                run_step,
                "order notes",
                partial(batch.replace, warehouse, INCREMENT_ORDERS, increment_orders),
            ),
        )
        report.sales = run_step(
            "sales",
            partial(load_sales, warehouse, staged_orders, batch, classified_sales),
        )
        retention_days = [
            day
            for day in report.business_dates()
            if day.weekday() == options.retention_weekday
        ]
        report.retention = run_step(
            "retention", partial(refresh_retention, warehouse, retention_days)
        )

    validate_existing_sales(warehouse)
    warehouse.set_up()
    with scratch_scope(warehouse.spark):
        (orders, is_empty), (files, file_stats) = run_concurrently(
            warehouse.spark,
            partial(
                run_step,
                "reading",
                lambda: (df := read(ORDERS), not options.allow_empty and df.isEmpty()),
            ),
            partial(
                run_step,
                "listing",
                lambda: _materialize_file_listing(
                    deliveries.required_files(source, days), feeds
                ),
            ),
        )
        report.missing_files = file_stats["missing"]
        missing_files_message = f"{file_stats['missing']} missing files, such as {file_stats['example']}; {DELIVERY_FILES} lists them"
        if options.strict and not is_empty:
            if report.missing_files:
                raise BatchRefused(f"{file_stats['example']} is missing")
            run_step(
                "checking",
                partial(
                    _validate_delivery, warehouse, orders, read, options.side_feeds
                ),
            )
        batch = DeliveryBatch.of(files, file_stats)
        feeds_to_clear = (
            []
            if options.keep_staging
            else [feed for feed in FEEDS if is_empty or feed not in feeds]
        )
        actions = [
            partial(run_step, feed.name, partial(warehouse.replace, feed.staging, None))
            for feed in feeds_to_clear
        ]
        if not is_empty:
            actions += [
                partial(run_step, feed.name, partial(stage, feed, batch))
                for feed in options.side_feeds
            ]
            actions.append(partial(load_mart, orders, batch))
        write_file_listing = partial(
            run_step,
            "file notes",
            partial(batch.replace, warehouse, DELIVERY_FILES, files),
        )
        run_concurrently(warehouse.spark, write_file_listing, *actions)
    if is_empty:
        raise EmptyDelivery()
    if report.missing_files:
        if not options.allow_incomplete:
            raise IncompleteDelivery(missing_files_message)
        log.warning("%s", missing_files_message)
    return report


def _materialize_file_listing(
    files: DataFrame, feeds: Sequence[Feed]
) -> tuple[DataFrame, dict[str, Any]]:
    return materialize_with(
        with_lot_partition(
            files.filter(col("feed").isin([feed.name for feed in feeds]))
        ),
        missing="count_if(is_missing)",
        example="min(IF(is_missing, delivery || '/' || file_name, NULL))",
        **DeliveryBatch.AGGREGATES,
    )


def _validate_delivery(
    warehouse: Warehouse,
    orders: DataFrame,
    read: Callable[[Feed], DataFrame],
    side_feeds: Sequence[Feed],
) -> None:
    require_clean(
        orders, *(warehouse.read(table) for table in (CALENDAR, CUSTOMERS, ITEMS))
    )
    for feed in side_feeds:
        require_stageable(read(feed), feed)


def _run_step(
    options: LoadOptions, report: LoadReport, name: str, action: Callable[[], T]
) -> T:
    """Run a step, retrying on any exception except `DataError` and `Stopped`."""
    retries_left = options.retries
    while True:
        try:
            if options.before_step:
                options.before_step(name, report)
            return action()
        except (DataError, Stopped):
            raise
        except Exception:
            if retries_left <= 0:
                raise
            retries_left -= 1
            log.warning(
                "the step '%s' failed and will be tried again", name, exc_info=True
            )
            time.sleep(options.retry_delay)
