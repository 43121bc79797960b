"""Write deliveries to staging, rejected rows to quarantine, and row counts for both to the `ops` layer.

A daily or full load overwrites the whole staging table. In other loads, and always for quarantine
and row counts, restaging a delivery replaces only its own rows and leaves other deliveries intact.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse.functions.times import distinct_dates_sql, parse_dates
from tallyhouse.operators.repeats import build_duplicate_filter
from tallyhouse.operators.skew import is_small_row_count, coalesce_if_small, spread_join
from tallyhouse.plans.staging import (
    classify_rows,
    dedup_key,
    split_clean_and_suspect,
    with_lot_partition,
)
from tallyhouse.schemas import INCREMENT, Feed, Table, omit_columns
from tallyhouse.scratch import discard, materialize, materialize_with
from tallyhouse.session import run_concurrently, is_small
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Data spanning several lots is shuffled by lot if its files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class DeliveryBatch:
    """The deliveries ingested by one load, and the `lot` partitions that contain their rows.

    `deliveries` is a single delivery name or a DataFrame of names. There are never more lots than days.
    """

    deliveries: str | DataFrame
    lots: frozenset[str]

    # Aggregates that `of` needs to build a batch, computed over rows with a `lot` column.
    AGGREGATES = {
        "lots": "collect_set(lot)",
        "only": "IF(min(delivery) = max(delivery), min(delivery), NULL)",
    }

    @classmethod
    def of(cls, df: DataFrame, metrics: Mapping[str, Any]) -> DeliveryBatch:
        return cls(
            metrics["only"] or materialize(df.select("delivery").distinct()),
            frozenset(metrics["lots"]),
        )

    def read(self, warehouse: Warehouse, table: Table) -> DataFrame:
        return self._pick(warehouse.read(table, self.lots), own=True)

    def replace(
        self,
        warehouse: Warehouse,
        table: Table,
        df: DataFrame | None,
        grouped: bool = False,
    ) -> None:
        """Replace any rows previously written for these deliveries with `df`, or delete them if it is None."""

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            retained_df = self._pick(existing_df, own=False)
            return (
                retained_df
                if df is None
                else retained_df.unionByName(df, allowMissingColumns=True)
            )

        warehouse.recover(table)
        if (
            warehouse.partitions(table, self.lots)
            and not self.read(warehouse, table).isEmpty()
        ):
            warehouse.rewrite(table, self.lots, merge_with_existing)
        elif df is not None:
            warehouse.append(table, df, self.lots, grouped)

    def _pick(self, df: DataFrame, own: bool) -> DataFrame:
        if isinstance(self.deliveries, str):
            return df.filter(col("delivery").eqNullSafe(self.deliveries) == own)
        return spread_join(
            df, self.deliveries, ["delivery"], "left_semi" if own else "left_anti"
        )


@dataclass(frozen=True)
class StagingReport:
    """A feed's row totals and incremental business dates for one load. See `Feed.row_counts` for a breakdown."""

    staged: int
    quarantined: int
    business_dates: set[date]


_SOURCE_AGGREGATES = {
    "business_dates": distinct_dates_sql(
        f"IF(source = '{INCREMENT}', batch_date, NULL)"
    ),
    **DeliveryBatch.AGGREGATES,
}


def stage_feed(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    batch: DeliveryBatch | None = None,
    alone: bool = False,
) -> tuple[DeliveryBatch, StagingReport]:
    """Deduplicate, validate and write `df`, which may contain any number of deliveries.

    If given, `batch` must cover all rows in `df`, and any of its deliveries missing from `df` have their
    previously written rows deleted. If `alone` is true, the whole staging table is overwritten.
    """
    # The size estimate for one day of a long feed covers all of its days, so count the rows to tell if it is small.
    row_count = None if is_small(df) else df.count()
    if row_count is not None and not is_small_row_count(row_count):
        return _stage_many(warehouse, feed, df, batch, alone)
    classified_df = coalesce_if_small(classify_rows(df, feed, row_count), row_count)
    return write_classified(warehouse, feed, classified_df, batch, alone)


def write_classified(
    warehouse: Warehouse,
    feed: Feed,
    classified_df: DataFrame,
    batch: DeliveryBatch | None = None,
    alone: bool = False,
) -> tuple[DeliveryBatch, StagingReport]:
    """Stage rows with a null `reason`, quarantine the rest and count both, evaluating the input only once."""
    df, metrics = materialize_with(
        with_lot_partition(classified_df),
        staged="count_if(reason IS NULL)",
        quarantined="count(reason)",
        **_SOURCE_AGGREGATES,
    )
    batch = batch or DeliveryBatch.of(df, metrics)
    counts_df = df.groupBy(*omit_columns(feed.row_counts.columns, "rows")).agg(
        expr("count(*) AS rows")
    )
    report = _write(warehouse, feed, df, counts_df, metrics, batch, alone)
    discard(df)
    return batch, report


def _stage_many(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    batch: DeliveryBatch | None,
    alone: bool,
) -> tuple[DeliveryBatch, StagingReport]:
    """Stage a large input, shuffling only invalid rows and possible duplicates. Clean rows are written directly."""
    with ExitStack() as cleanup_stack:

        def register_cleanup(materialized_df: DataFrame) -> DataFrame:
            cleanup_stack.callback(discard, materialized_df)
            return materialized_df

        # Input with a `reason` column is parsed from text, which is too slow to repeat for each pass below.
        df = with_lot_partition(
            register_cleanup(materialize(df)) if "reason" in df.columns else df
        )
        duplicate_filter = (
            register_cleanup(materialize(build_duplicate_filter(df, dedup_key(feed))))
            if feed.id_column
            else None
        )
        clean_df, suspect_df = split_clean_and_suspect(df, feed, duplicate_filter)
        checked_df = register_cleanup(
            materialize(classify_rows(register_cleanup(materialize(suspect_df)), feed))
        )
        counts_df, metrics = materialize_with(
            _row_counts(feed, df, checked_df.filter("reason IS NOT NULL")),
            staged="sum(IF(reason IS NULL, rows, 0))",
            quarantined="sum(IF(reason IS NULL, 0, rows))",
            **_SOURCE_AGGREGATES,
        )
        batch = batch or DeliveryBatch.of(counts_df, metrics)
        grouped = len(batch.lots) > 1 and metrics[
            "staged"
        ] >= MIN_FILE_ROWS * _count_unshuffled_files(df)
        classified_df = clean_df.unionByName(
            checked_df.hint("rebalance", "lot") if grouped else checked_df
        )
        return batch, _write(
            warehouse,
            feed,
            classified_df,
            register_cleanup(counts_df),
            metrics,
            batch,
            alone,
            grouped,
        )


def _count_unshuffled_files(df: DataFrame) -> int:
    """Count the files that writing `df` without a shuffle would produce: one per lot in each task."""
    return df.select(spark_partition_id(), "lot").distinct().count()


def _row_counts(
    feed: Feed, delivered_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Build the `feed.row_counts` rows. Staged counts are delivered minus rejected, to avoid scanning staged rows."""
    group_cols = omit_columns(feed.row_counts.columns, "reason", "rows")
    adjustments_df = rejected_df.selectExpr(
        *group_cols, "stack(2, string(NULL), -1, reason, 1) AS (reason, rows)"
    )
    deltas_df = adjustments_df.union(
        delivered_df.selectExpr(*group_cols, "string(NULL)", "1")
    )
    return (
        deltas_df.groupBy(*group_cols, "reason")
        .agg(expr("sum(rows) AS rows"))
        .filter("rows > 0")
    )


def _write(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    counts_df: DataFrame,
    metrics: Mapping[str, Any],
    batch: DeliveryBatch,
    alone: bool,
    grouped: bool = False,
) -> StagingReport:
    report = StagingReport(
        metrics["staged"],
        metrics["quarantined"],
        parse_dates(metrics["business_dates"]),
    )
    replace_batch = partial(batch.replace, warehouse)
    write_staging = (
        partial(warehouse.replace, partitions=batch.lots) if alone else replace_batch
    )
    run_concurrently(
        warehouse.spark,
        partial(
            write_staging,
            feed.staging,
            df.filter("reason IS NULL") if report.staged else None,
            grouped=grouped,
        ),
        partial(
            replace_batch,
            feed.quarantine,
            df.filter("reason IS NOT NULL") if report.quarantined else None,
        ),
        partial(replace_batch, feed.row_counts, counts_df if metrics["lots"] else None),
    )
    log.info(
        "%s: %d rows staged, %d quarantined",
        feed.name,
        report.staged,
        report.quarantined,
    )
    return report
