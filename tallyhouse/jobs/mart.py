"""Load steps for the calendar, the dimensions and the sales fact."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.staging import DeliveryBatch
from tallyhouse.operators.skew import coalesce_if_small
from tallyhouse.operators.upsert import with_new_ids
from tallyhouse.plans.calendar import calendar_between, missing_weeks, not_in_calendar
from tallyhouse.plans.dimensions import DIMENSIONS, Dimension, new_members
from tallyhouse.plans.sales import SKIP_REASONS, SUPERSEDED, classify_sales
from tallyhouse.plans.staging import with_lot_partition
from tallyhouse.quality.constraints import (
    find_key_violations,
    find_sales_foreign_key_violations,
    enforce_constraints,
    find_mart_violations,
)
from tallyhouse.schemas import CALENDAR, SALE_ID_WATERMARK, SALES, SKIPPED_SALES, Table
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import STORED_MART, Dataset
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"

# Metrics observed while the classified orders are written. Keys are unique if the loaded rows' duplicate
# counts (`rivals - 1`) add up to the number of superseded rows.
_OUTCOME_COUNT_EXPRS = [
    f"count_if(reason IS NULL) AS {LOADED}",
    *(f"count_if(reason = '{reason}') AS {reason}" for reason in SKIP_REASONS),
    "collect_set(IF(reason IS NULL, date_id, NULL)) AS days",
    f"""sum(IF(reason IS NULL, rivals - 1, 0)) != count_if(reason = '{SUPERSEDED}')
        OR some(reason IS NULL AND ({" OR ".join(f"{key} IS NULL" for key in SALES.key)})) AS broken_keys""",
]


@dataclass(frozen=True)
class DimensionInserts:
    """The number of rows inserted into a dimension, and how many are for ids with conflicting spellings."""

    rows: int = 0
    disputed: int = 0


@dataclass(frozen=True)
class ClassifiedSales:
    """The result of classifying staged orders.

    rows: candidate sales, each with a new surrogate `id` and a skip `reason` (null for rows to load).
    last_id: an upper bound on the assigned ids.
    tally: the observed values of `_OUTCOME_COUNT_EXPRS`.
    """

    rows: DataFrame
    last_id: int
    tally: Mapping[str, Any]


def import_mart(
    warehouse: Warehouse, dataset: Dataset, tables: Sequence[Table] = STORED_MART
) -> Warehouse:
    """Import an existing mart, overwriting the warehouse's `tables` with those in `dataset`."""
    writes = [
        partial(warehouse.replace, table, dataset.read(table)) for table in tables
    ]
    if SALES in tables:
        writes.append(
            partial(
                warehouse.replace,
                SALE_ID_WATERMARK,
                dataset.read(SALES).selectExpr("max(id) AS last_id"),
            )
        )
    run_concurrently(warehouse.spark, *writes)
    return warehouse


def create_working_copy(
    spark: SparkSession, folder: str, tables: Sequence[Table] = STORED_MART
) -> Warehouse:
    """Create a temporary warehouse in the cluster's shared folder, seeded with `tables` from `folder`."""
    return import_mart(Warehouse.scratch(spark), Dataset(spark, folder), tables)


def fill_calendar(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Append the missing calendar days from `start_date` to `end_date` and return them."""
    days = calendar_between(warehouse.spark, start_date, end_date)
    return _add_days(warehouse, not_in_calendar(days, warehouse.read(CALENDAR)))


def extend_calendar(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Extend the calendar to cover the full week of each missing order date, and return the added days."""
    return _add_days(warehouse, missing_weeks(orders, warehouse.read(CALENDAR)))


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    orders: DataFrame,
    intake: DeliveryBatch | None = None,
) -> DimensionInserts:
    """Append the new dimension members found in the staged `orders`.

    Members are first written to the audit table `dimension.arrivals`, which records their source and
    whether they had conflicting spellings. Both appends skip existing ids, so an interruption between
    them neither loses nor duplicates rows. Pass the orders' batch as `intake` to prune older audit partitions.
    """
    id_column = dimension.id_column
    partitions = intake and intake.lots
    existing_ids = warehouse.read(dimension.table).select(id_column)
    has_audit_rows = bool(warehouse.partitions(dimension.arrivals, partitions))
    known_ids = (
        existing_ids.union(
            warehouse.read(dimension.arrivals, partitions).select(id_column)
        )
        if has_audit_rows
        else existing_ids
    )
    warehouse.append(
        dimension.arrivals,
        with_lot_partition(new_members(orders, dimension, known_ids)),
        partitions,
    )
    if not warehouse.partitions(dimension.arrivals, partitions):
        return DimensionInserts()

    audit_rows = warehouse.read(dimension.arrivals, partitions)
    inserts = (
        audit_rows.join(existing_ids, id_column, "left_anti")
        if has_audit_rows
        else audit_rows
    )
    observation = Observation()
    observed_inserts = inserts.observe(
        observation, expr("count(*) AS rows"), expr("count_if(is_disputed) AS disputed")
    )
    warehouse.append(dimension.table, observed_inserts)
    log.info("%s: %s, see %s", dimension.table, observation.get, dimension.arrivals)
    return DimensionInserts(**observation.get)


def load_dimensions(
    warehouse: Warehouse, orders: DataFrame, intake: DeliveryBatch
) -> dict[str, DimensionInserts]:
    loads = (
        partial(load_dimension, warehouse, dimension, orders, intake)
        for dimension in DIMENSIONS
    )
    return dict(
        zip(
            (dimension.label for dimension in DIMENSIONS),
            run_concurrently(warehouse.spark, *loads),
            strict=True,
        )
    )


def judge_sales(
    warehouse: Warehouse, orders: DataFrame, row_count: int | None = None
) -> ClassifiedSales:
    """Classify the staged `orders` as sales to load or skip, and assign surrogate ids.

    This modifies no tables and does not depend on new dimension members being loaded.
    """
    classified, last_id = run_concurrently(
        warehouse.spark,
        lambda: coalesce_if_small(
            classify_sales(orders, warehouse.read(CALENDAR), row_count), row_count
        ),
        partial(_last_sale_id, warehouse),
    )
    observation = Observation()
    sales, last_id = with_new_ids(
        classified.observe(observation, *map(expr, _OUTCOME_COUNT_EXPRS)).drop(
            "rivals"
        ),
        after=last_id,
    )
    return ClassifiedSales(sales, last_id, observation.get)


def load_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    intake: DeliveryBatch,
    judged: ClassifiedSales | None = None,
) -> Counter[str]:
    """Upsert valid sales from the staged `orders` and quarantine the skipped orders.

    Only the affected dates are read and written. Returns order counts by outcome: 'loaded' or
    the skip reason. The orders are classified here unless a precomputed result is passed as `judged`.
    """
    with scratch_scope(warehouse.spark):
        judged = judged or judge_sales(warehouse, orders)
        sales, metrics = judged.rows, judged.tally
        if metrics["broken_keys"]:
            raise ConstraintViolation(
                f"null or repeated key ({', '.join(SALES.key)}) among the new sales"
            )
        valid_sales = sales.filter("reason IS NULL")
        days = metrics["days"]
        outcome_counts = +Counter(
            {outcome: metrics[outcome] for outcome in (LOADED, *SKIP_REASONS)}
        )
        skipped_sales = (
            with_lot_partition(sales.filter("reason IS NOT NULL"))
            if outcome_counts.keys() - {LOADED}
            else None
        )
        enforce_constraints(
            find_sales_foreign_key_violations(valid_sales, warehouse.read)
        )
        run_concurrently(
            warehouse.spark,
            partial(intake.replace, warehouse, SKIPPED_SALES, skipped_sales),
            partial(_upsert_sales, warehouse, days, valid_sales, judged.last_id),
        )
    log.info("%s: %s on %d days", SALES, dict(outcome_counts), len(days))
    return outcome_counts


def check_mart(warehouse: Warehouse) -> None:
    """Raise `ConstraintViolation` if the mart has any primary or foreign key violations."""
    enforce_constraints(*find_mart_violations(warehouse.read))


def validate_existing_sales(warehouse: Warehouse) -> None:
    """Validate the keys of a sales fact that no load has written to yet, as an upsert would merge duplicates."""
    if not warehouse.has_files(SALE_ID_WATERMARK) and warehouse.has_files(SALES):
        enforce_constraints(
            find_key_violations(warehouse.read(SALES), SALES.key, SALES.name)
        )


def _upsert_sales(
    warehouse: Warehouse, days: Sequence[int], sales: DataFrame, last_id: int
) -> None:
    """Upsert `sales`, writing the id watermark first so that no stored id ever exceeds it."""
    warehouse.replace(
        SALE_ID_WATERMARK,
        create_literal_df(warehouse.spark, SALE_ID_WATERMARK.columns, [(last_id,)]),
    )
    if days:
        warehouse.upsert(SALES, days, sales, keep=["id"])


def _last_sale_id(warehouse: Warehouse) -> int:
    """Return an upper bound on the stored sale ids, scanning the fact table only if there is no watermark."""
    for table, column in ((SALE_ID_WATERMARK, "last_id"), (SALES, "id")):
        (last_id,) = warehouse.read(table).selectExpr(f"max({column})").first()
        if last_id is not None:
            return last_id
    return 0


def _add_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    days = materialize(days)
    warehouse.append(CALENDAR, days)
    return days
