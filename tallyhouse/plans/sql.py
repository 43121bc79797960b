"""DuckDB SQL reference implementation of the mart's rules, using views over the Parquet tables.

Every package has such a module. The queries favor readability over scalability and share no code
with the Spark plans, so that tests can cross-check the two implementations. This module holds
the SQL fragments that several of them share.
"""

DELIVERED_ORDERS = """(
    SELECT 'export' AS source, NULL::DATE AS batch_date, *, 'shipped' AS status FROM user_order_log
    UNION ALL BY NAME
    SELECT 'increment' AS source, * FROM user_order_log_inc
)"""

ORDER_COLUMNS = """uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
    item_id, item_name, quantity, payment_amount, status"""

HAS_NULL = "(uniq_id IS NULL OR date_time IS NULL OR city_id IS NULL OR customer_id IS NULL OR item_id IS NULL)"

IS_OVERLONG = """coalesce(
    length(uniq_id) > 32 OR length(status) > 15 OR length(city_name) > 100
    OR length(first_name) > 100 OR length(last_name) > 100 OR length(item_name) > 100, false)"""

IS_VALID = f"NOT ({HAS_NULL} OR {IS_OVERLONG})"

IS_ON_TIME = "(source = 'export' OR date_time::DATE = batch_date)"

SIGNED_AMOUNT = "(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END)::DECIMAL(10,2)"

REVENUE = "(payment_amount::DECIMAL(19,2) * quantity)"

STAGED_ORDERS = f"""(
    SELECT * FROM {DELIVERED_ORDERS}
    QUALIFY row_number() OVER (PARTITION BY batch_date, uniq_id ORDER BY row_no) = 1 AND {IS_VALID}
)"""

DELIVERED_SALES = f"""(
    SELECT source, batch_date, date_id, item_id, customer_id, city_id, quantity, {SIGNED_AMOUNT} AS payment_amount
    FROM {STAGED_ORDERS} JOIN d_calendar ON date_actual = date_time::DATE
    WHERE {IS_ON_TIME}
    QUALIFY row_number() OVER (PARTITION BY source, date_id, item_id, customer_id, city_id ORDER BY row_no DESC) = 1
)"""

DISTINCT_ORDERS = f"""(
    SELECT * FROM {DELIVERED_ORDERS} WHERE uniq_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY source, row_no) = 1
)"""

EXPORT_ORDERS = f"(SELECT * FROM {DISTINCT_ORDERS} WHERE source = 'export')"

CUSTOMER_ACTIONS = """(
    SELECT * FROM user_activity_log WHERE uniq_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY row_no) = 1
        AND customer_id IS NOT NULL AND date_time IS NOT NULL
)"""

SESSIONS = f"""(
    SELECT customer_id, min(date_time) AS session_start, max(date_time) AS session_end,
        count(*) AS actions, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY date_time, row_no) AS visit
        FROM (
            SELECT *, coalesce(date_time > lag(date_time) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
            FROM {CUSTOMER_ACTIONS}
            WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_time, row_no)
        )
    )
    GROUP BY customer_id, visit
)"""

DATED_SALES = f"""(
    SELECT f_sales.*, coalesce({REVENUE}, 0) AS revenue, date_actual AS sale_day,
        date_trunc('week', date_actual)::DATE AS week_start, date_trunc('month', date_actual)::DATE AS month_start
    FROM f_sales JOIN d_calendar USING (date_id)
)"""

PURCHASES = f"(SELECT * FROM {DATED_SALES} WHERE payment_amount > 0)"


def upserted_sales(incoming: str) -> str:
    """Return SQL for the fact table after upserting the `incoming` subquery, excluding surrogate keys."""
    return f"""
        SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount FROM {incoming}
        UNION ALL
        SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount
        FROM f_sales ANTI JOIN {incoming} AS incoming USING (date_id, item_id, customer_id, city_id)"""


def retention_of(sales: str, days: str) -> str:
    """Return SQL for the retention mart from the `sales` relation, for calendar days matching the `days` predicate."""
    return f"""
        SELECT strftime(first_day_of_week, '%d.%m.%Y') || ' - ' || strftime(last_day_of_week, '%d.%m.%Y')
                AS period_name,
            week_of_year::BIGINT AS period_id, figures.* EXCLUDE (date_id),
            refunded_customer_count AS customers_refunded
        FROM (
            SELECT date_id, item_id,
                count(*)::INT AS new_customers_count,
                count(CASE WHEN day_sales = 2 THEN 1 END)::INT AS returning_customers_count,
                count(CASE WHEN lowest_amount < 0 THEN 1 END)::INT AS refunded_customer_count,
                round(sum(revenue))::BIGINT AS new_customers_revenue,
                round(sum(CASE WHEN day_sales = 2 THEN revenue END))::BIGINT AS returning_customers_revenue
            FROM (
                SELECT date_id, item_id, sum({REVENUE}) AS revenue, min(payment_amount) AS lowest_amount,
                    sum(count(*)) OVER (PARTITION BY date_id, customer_id) AS day_sales
                FROM {sales} GROUP BY date_id, item_id, customer_id
            )
            GROUP BY date_id, item_id
        ) AS figures JOIN d_calendar USING (date_id)
        WHERE {days}"""
