"""DuckDB SQL reference queries for the final output of each streaming job, used as expected results in tests."""

from tallyhouse.plans.sql import (
    CUSTOMER_ACTIONS,
    DELIVERED_SALES,
    IS_VALID,
    ORDER_COLUMNS,
    REVENUE,
    SESSIONS,
    SIGNED_AMOUNT,
    retention_of,
    upserted_sales,
)

_FIRST_COPIES = """(
    SELECT * FROM user_order_log_inc WHERE uniq_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY row_no) = 1
)"""

STREAM_ORDER_STAGING = (
    f"SELECT batch_date, row_no, {ORDER_COLUMNS} FROM {_FIRST_COPIES} WHERE {IS_VALID}"
)

STREAM_DIMENSION_INSERTS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension}_id AS member_id, {name_column} AS name, row_no AS first_row_no, batch_date
    FROM ({STREAM_ORDER_STAGING}) ANTI JOIN d_{dimension} USING ({dimension}_id)
    QUALIFY row_number() OVER (PARTITION BY {dimension}_id ORDER BY row_no) = 1"""
    for dimension, name_column in [
        ("city", "city_name"),
        ("customer", "last_name"),
        ("item", "item_name"),
    ]
)

# The fact table's surrogate key `id` is excluded because any unused value is valid for a new sale.
STREAM_SALES_UPSERT = upserted_sales(f"""(
    SELECT date_id, item_id, customer_id, city_id, quantity, {SIGNED_AMOUNT} AS payment_amount
    FROM ({STREAM_ORDER_STAGING}) JOIN d_calendar ON date_actual = date_time::DATE
    QUALIFY row_number() OVER (PARTITION BY date_id, item_id, customer_id, city_id ORDER BY row_no DESC) = 1
)""")

STREAM_RETENTION = retention_of(
    f"(FROM {DELIVERED_SALES} WHERE source = 'increment')", "isodow(date_actual) = 2"
)

STREAM_HOURLY_REVENUE = f"""
    SELECT date_trunc('hour', date_time) AS hour_start, city_id,
        count(*) FILTER (status IS DISTINCT FROM 'refunded') AS orders,
        count(*) FILTER (status = 'refunded') AS refunds,
        coalesce(sum(CASE WHEN status = 'refunded' THEN -{REVENUE} ELSE {REVENUE} END), 0) AS net_revenue
    FROM {_FIRST_COPIES} WHERE city_id IS NOT NULL AND abs(date_time::DATE - batch_date) <= 3 GROUP BY ALL"""

STREAM_ACTIVITY_SESSIONS = f"SELECT * FROM {SESSIONS}"

STREAM_ACTIONS_BEFORE_ORDER = f"""
    SELECT placed.uniq_id, placed.customer_id, count(done.row_no) AS actions, max(done.date_time) AS last_action_time
    FROM {_FIRST_COPIES} AS placed LEFT JOIN {CUSTOMER_ACTIONS} AS done ON placed.customer_id = done.customer_id
        AND done.date_time BETWEEN placed.date_time - INTERVAL 1 HOUR AND placed.date_time
    WHERE placed.customer_id IS NOT NULL AND placed.date_time IS NOT NULL
    GROUP BY ALL"""
