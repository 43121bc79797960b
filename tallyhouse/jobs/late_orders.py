"""Load orders that the daily runs skipped because they arrived in another date's increment."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.mart import load_sales
from tallyhouse.jobs.staging import DeliveryBatch
from tallyhouse.operators.picking import flag_members
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.plans.sales import KEY_CONFLICT, find_missed_orders
from tallyhouse.schemas import CALENDAR, INCREMENT_ORDERS, SALE_KEY, SALES, Table
from tallyhouse.scratch import materialize, materialize_with, scratch_scope
from tallyhouse.warehouse import Warehouse

# Source and delivery name used to load these orders, or to quarantine them if they are still rejected.
RELOAD = "reload"

# Tracks missed orders that a completed reload has loaded or permanently quarantined.
PROCESSED_LATE_ORDERS = Table(
    "ops",
    "settled_late_orders",
    {"uniq_id": "string", "delivery": "string"},
    partition="delivery",
)


def reload_missed_orders(warehouse: Warehouse) -> Counter[str]:
    """Load missed orders from all increments under their order dates and return counts by outcome.

    The load is insert-only: an order whose sale key already exists is quarantined as `key_taken`. Each
    order is processed once and its outcome is final, unless its date is missing from the calendar, in
    which case the next run retries it. Run `backfill_retention` separately to refresh the retention mart.
    """
    warehouse.set_up()
    run_id = f"{RELOAD}-{len(warehouse.partitions(PROCESSED_LATE_ORDERS)) + 1}"
    unprocessed_df = find_missed_orders(warehouse.read(INCREMENT_ORDERS)).join(
        warehouse.read(PROCESSED_LATE_ORDERS), "uniq_id", "left_anti"
    )
    with scratch_scope(warehouse.spark):
        missed_df, metrics = materialize_with(
            with_date_id(unprocessed_df, warehouse.read(CALENDAR)),
            days="collect_set(date_id)",
        )
        flagged_df = flag_members(
            missed_df, warehouse.read(SALES, metrics["days"]), SALE_KEY, "is_taken"
        ).withColumns(
            {
                "source": lit(RELOAD),
                "delivery": when(isnull("date_id"), RELOAD).otherwise(run_id),
                "reason": when(col("is_taken"), KEY_CONFLICT),
            }
        )
        orders_df = materialize(flagged_df.drop("date_id"))
        deliveries_df = create_literal_df(
            warehouse.spark, {"delivery": "string"}, [(RELOAD,), (run_id,)]
        )
        outcome_counts = load_sales(
            warehouse, orders_df, DeliveryBatch(deliveries_df, frozenset({RELOAD}))
        )
        warehouse.replace_partitions(
            PROCESSED_LATE_ORDERS, [run_id], orders_df.filter(col("delivery") == run_id)
        )
    return outcome_counts
