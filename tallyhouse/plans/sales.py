"""Transform orders into sales fact rows.

A sale is keyed by day, item, customer and city. Orders sharing a key are deduplicated to the last
one delivered rather than summed; a refund is a sale with a negative amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnull,
    when,
)

from tallyhouse.functions.money import (
    is_refund,
    revenue,
    negate_if_refund,
    total,
    units,
)
from tallyhouse.functions.times import day_of, month_start
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.operators.skew import over_groups
from tallyhouse.plans.calendar import with_date_id
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    INCREMENT,
    LINEAGE,
    MONEY,
    SALE_KEY,
    SALE_MEASURES,
    TOTAL,
    Table,
)

OTHER_DAY = "other_day"
NO_CALENDAR_DAY = "no_calendar_day"
SUPERSEDED = "superseded"
KEY_CONFLICT = "key_taken"
SKIP_REASONS = (OTHER_DAY, NO_CALENDAR_DAY, SUPERSEDED, KEY_CONFLICT)

# The sale key with `sale_day` instead of `date_id`, so it also covers dates missing from the calendar.
DAY_KEY = ("customer_id", "item_id", "city_id", "sale_day")

NETTED_SALES = Table(
    "mart",
    "f_sales_netted",
    {
        **dict.fromkeys([*SALE_KEY, "orders", "refunds", "net_quantity"], "bigint"),
        "net_revenue": TOTAL,
        "sale_month": "date",
    },
    key=SALE_KEY,
    partition="sale_month",
)
MISSED_ORDERS = Table(
    "quarantine",
    "missed_orders",
    {
        "uniq_id": "string",
        "batch_date": "date",
        "days_late": "int",
        **dict.fromkeys([*SALE_KEY, "quantity"], "bigint"),
        "payment_amount": MONEY,
        "sale_day": "date",
    },
    key=("uniq_id",),
    partition="sale_day",
)


def is_due() -> Column:
    """Whether an order may feed the fact: an increment loads only its own business date."""
    return expr(
        f"source != '{INCREMENT}' OR coalesce(date(date_time) = batch_date, false)"
    )


def skip_reason() -> Column:
    """Return the row-level reason to skip an order, or null. Requires a `date_id` column."""
    return when(~is_due(), OTHER_DAY).when(isnull("date_id"), NO_CALENDAR_DAY)


def deduplicate_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest eligible sale per sale key from staged `orders`, with its measures."""
    eligible = _candidate_sales(orders, calendar).filter("reason IS NULL")
    return first_row_per_group(
        eligible, SALE_KEY, [desc(name) for name in ARRIVAL_ORDER]
    ).selectExpr(*SALE_KEY, *SALE_MEASURES)


def classify_sales(
    orders: DataFrame, calendar: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return all staged `orders` as sales with a skip `reason`, which is null for rows to load.

    Existing reasons are preserved. `rivals` counts the eligible orders that share the row's key.
    """
    arrival = f"struct({', '.join(ARRIVAL_ORDER)})"
    last_arrival = expr(f"max(IF(reason IS NULL, {arrival}, NULL))")
    with_key_stats = over_groups(
        _candidate_sales(orders, calendar),
        DAY_KEY,
        keys_like=orders.withColumn("sale_day", day_of()),
        row_count=row_count,
        _last=last_arrival,
        rivals=expr("count_if(reason IS NULL)"),
    )
    reason = expr(f"coalesce(reason, IF({arrival} = _last, NULL, '{SUPERSEDED}'))")
    return with_key_stats.withColumn("reason", reason).drop("_last")


def change_set(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview an upsert into the `stored` fact table, labeling each `incoming` sale insert, update or unchanged."""
    new = incoming.selectExpr(
        *SALE_KEY, "quantity AS new_quantity", "payment_amount AS new_amount"
    )
    old = stored.selectExpr(
        *SALE_KEY,
        "id AS stored_id",
        "quantity AS old_quantity",
        "payment_amount AS old_amount",
    )
    return new.join(old, list(SALE_KEY), "left").selectExpr(
        *SALE_KEY,
        """CASE WHEN stored_id IS NULL THEN 'insert'
                WHEN old_quantity <=> new_quantity AND old_amount <=> new_amount THEN 'unchanged'
                ELSE 'update'
           END AS action""",
        "stored_id",
        "old_quantity",
        "old_amount",
        "new_quantity",
        "new_amount",
    )


def filter_sales_to_order_days(
    orders: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Filter stored `sales` to the dates that `orders` could load, to avoid shuffling other dates."""
    date_ids = (
        with_date_id(orders.filter(is_due()), calendar).select("date_id").distinct()
    )
    return sales.join(broadcast(date_ids), "date_id", "left_semi")


def netted_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build `NETTED_SALES` rows by summing deduplicated `orders` per sale key, so that none is superseded."""
    dated_orders = with_date_id(orders, calendar).dropna(subset=SALE_KEY)
    return dated_orders.groupBy(
        *SALE_KEY, month_start("sale_day").alias("sale_month")
    ).agg(
        count("*").alias("orders"),
        count_if(is_refund()).alias("refunds"),
        units(negate_if_refund("quantity")).alias("net_quantity"),
        total(negate_if_refund(revenue())).alias("net_revenue"),
    )


def find_missed_orders(orders: DataFrame) -> DataFrame:
    """Return the first occurrence of each staged order that no increment delivered on its order date."""
    due_first = [desc("is_due"), "row_no", "load_order"]
    deduplicated = first_row_per_group(
        orders.withColumn("is_due", is_due()), ["uniq_id"], due_first
    )
    return deduplicated.filter("NOT is_due").drop("is_due")


def missed_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build `MISSED_ORDERS` rows by converting the result of `find_missed_orders` to sales."""
    missed = with_date_id(find_missed_orders(orders), calendar).withColumns(
        {
            "days_late": datediff("batch_date", "sale_day"),
            "payment_amount": negate_if_refund("payment_amount"),
        }
    )
    return missed.selectExpr(*MISSED_ORDERS.columns)


def purchases(sales: DataFrame) -> DataFrame:
    """Return sales with a positive amount, excluding refunds and zero or null amounts."""
    return sales.filter("payment_amount > 0")


def _candidate_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    dated_orders = with_date_id(orders, calendar)
    reason = (
        coalesce("reason", skip_reason())
        if "reason" in orders.columns
        else skip_reason()
    )
    classified = dated_orders.withColumns(
        {"payment_amount": negate_if_refund("payment_amount"), "reason": reason}
    )
    return classified.selectExpr(
        *LINEAGE, "sale_day", *SALE_KEY, *SALE_MEASURES, "reason"
    )
