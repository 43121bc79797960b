"""DuckDB reference queries that compute each job's expected output for the tests.

The sales fact's surrogate `id` is excluded because any unused value is valid for a new sale.
"""

from tallyhouse.plans.sql import (
    DELIVERED_SALES,
    DISTINCT_ORDERS,
    EXPORT_ORDERS,
    ORDER_COLUMNS,
    REVENUE,
    SIGNED_AMOUNT,
    STAGED_ORDERS,
    retention_of,
    upserted_sales,
)
from tallyhouse.sources.sql import (
    ACTIVITY_LINES,
    ORDER_LINES,
    PRICE_LINES,
    RESEARCH_LINES,
)

FULL_LOAD = upserted_sales(f"(FROM {DELIVERED_SALES} WHERE source = 'export')")

DAILY_INCREMENT = upserted_sales(
    f"(FROM {DELIVERED_SALES} WHERE batch_date = '2025-12-30')"
)

DAILY_INCREMENT_WITH_RETENTION = retention_of(
    f"({DAILY_INCREMENT})", "date_actual = '2025-12-30'"
)

BACKFILL_LAST_WEEK = upserted_sales(
    f"(FROM {DELIVERED_SALES} WHERE batch_date BETWEEN '2025-12-29' AND '2026-01-04')"
)

_AFTER_ALL_INCREMENTS = upserted_sales(
    f"(FROM {DELIVERED_SALES} WHERE source = 'increment')"
)

BACKFILL_RESUME_AFTER_STOP = f"""
    WITH sales AS ({_AFTER_ALL_INCREMENTS})
    SELECT business_date,
        CASE WHEN business_date IN (SELECT batch_date FROM user_order_log_inc) THEN 'loaded' ELSE 'empty' END
            AS outcome,
        count(item_id) AS sale_rows, coalesce(sum(payment_amount), 0) AS net_amount
    FROM (SELECT DATE '2025-12-22' + n::INT AS business_date FROM range(28) AS days(n))
        LEFT JOIN d_calendar ON date_actual = business_date
        LEFT JOIN sales USING (date_id)
    GROUP BY business_date"""

WAREHOUSE_REBUILD = f"""
    SELECT * EXCLUDE (source, batch_date) FROM {DELIVERED_SALES}
    QUALIFY row_number() OVER (PARTITION BY date_id, item_id, customer_id, city_id ORDER BY source DESC) = 1"""

CSV_FOLDER_LOAD = f"""
    SELECT date_id, item_id, customer_id, city_id, quantity, {SIGNED_AMOUNT} AS payment_amount
    FROM {ORDER_LINES} JOIN d_calendar ON date_actual = date_time::DATE
    WHERE file_name = 'user_order_log.csv' OR date_actual = batch_date
    QUALIFY row_number() OVER (PARTITION BY date_id, item_id, customer_id, city_id ORDER BY line_id DESC) = 1"""

LAND_ORDER_CSV = f"SELECT * EXCLUDE (file_name, batch_date) FROM {ORDER_LINES}"

LAND_ACTIVITY_CSV = f"SELECT * EXCLUDE (file_name, batch_date) FROM {ACTIVITY_LINES}"

LAND_RESEARCH_CSV = f"SELECT * EXCLUDE (file_name, batch_date) FROM {RESEARCH_LINES}"

LAND_PRICE_CSV = f"SELECT * EXCLUDE (file_name, batch_date) FROM {PRICE_LINES}"

STAGE_ORDER_LOG = (
    f"SELECT row_no, {ORDER_COLUMNS} FROM {STAGED_ORDERS} WHERE source = 'export'"
)

STAGE_ORDER_INCREMENTS = f"SELECT batch_date, row_no, {ORDER_COLUMNS} FROM {STAGED_ORDERS} WHERE source = 'increment'"

STAGE_ACTIVITY_LOG = """
    SELECT * FROM user_activity_log
    QUALIFY row_number() OVER (PARTITION BY batch_date, uniq_id ORDER BY row_no) = 1
        AND coalesce(length(uniq_id), 0) <= 100"""

STAGE_CUSTOMER_RESEARCH = "SELECT * FROM customer_research"

STAGE_PRICE_LOG = "SELECT * FROM price_log WHERE coalesce(length(name), 0) <= 100"

LOAD_D_CITY = f"""
    SELECT city_id, city_name, false AS is_new FROM d_city
    UNION ALL
    SELECT DISTINCT city_id, city_name, true FROM {STAGED_ORDERS} ANTI JOIN d_city USING (city_id)
    QUALIFY rank() OVER (PARTITION BY city_id ORDER BY batch_date NULLS FIRST) = 1"""

LOAD_D_CUSTOMER = f"""
    SELECT customer_id, first_name, last_name, city_id, false AS is_new FROM d_customer
    UNION ALL
    SELECT customer_id, first_name, last_name,
        max(city_id) OVER (PARTITION BY customer_id, batch_date, first_name, last_name), true
    FROM {STAGED_ORDERS} ANTI JOIN d_customer USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date NULLS FIRST, row_no) = 1"""

LOAD_D_ITEM = f"""
    SELECT item_id, item_name, false AS is_new FROM d_item
    UNION ALL
    SELECT item_id, item_name, true FROM {STAGED_ORDERS} ANTI JOIN d_item USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_date NULLS FIRST, row_no) = 1"""

EXTEND_D_CALENDAR = """
    WITH mondays AS (
        SELECT DISTINCT date_trunc('week', date_time)::DATE AS monday
        FROM (SELECT date_time FROM user_order_log UNION ALL SELECT date_time FROM user_order_log_inc)
            ANTI JOIN d_calendar ON date_actual = date_time::DATE
        WHERE date_time IS NOT NULL
    )
    SELECT strftime(date_actual, '%Y%m%d')::BIGINT AS date_id, date_actual, week(date_actual)::INT AS week_of_year,
        monday AS first_day_of_week, monday + 6 AS last_day_of_week, year(date_actual)::INT AS year_actual
    FROM (SELECT monday, monday + unnest(range(7))::INT AS date_actual FROM mondays)
        ANTI JOIN d_calendar USING (date_actual)"""

CUSTOMER_HISTORY = f"""
    WITH moments AS (
        SELECT * FROM {EXPORT_ORDERS} WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, date_time ORDER BY row_no DESC) = 1
    ), changes AS (
        SELECT * FROM moments
        WINDOW earlier AS (PARTITION BY customer_id ORDER BY date_time)
        QUALIFY row_number() OVER earlier = 1
            OR first_name IS DISTINCT FROM lag(first_name) OVER earlier
            OR last_name IS DISTINCT FROM lag(last_name) OVER earlier
            OR city_id IS DISTINCT FROM lag(city_id) OVER earlier
    )
    SELECT customer_id, (row_number() OVER in_time)::INT AS version, first_name, last_name, city_id,
        date_time AS valid_from, lead(date_time) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_time)"""

F_SALES_NETTED = f"""
    SELECT date_id, item_id, customer_id, city_id, count(*) AS orders, count(*) FILTER (direction < 0) AS refunds,
        coalesce(sum(direction * quantity), 0)::BIGINT AS net_quantity,
        coalesce(sum(direction * {REVENUE}), 0)::DECIMAL(38,2) AS net_revenue
    FROM (SELECT *, CASE WHEN status = 'refunded' THEN -1 ELSE 1 END AS direction FROM {DISTINCT_ORDERS})
        JOIN d_calendar ON date_actual = date_time::DATE
    WHERE item_id IS NOT NULL AND customer_id IS NOT NULL AND city_id IS NOT NULL
    GROUP BY ALL"""

_MISSED_ORDERS = f"""(
    SELECT row_no, uniq_id, batch_date, (batch_date - date_time::DATE)::INT AS days_late,
        date_id, item_id, customer_id, city_id, quantity, {SIGNED_AMOUNT} AS payment_amount
    FROM {STAGED_ORDERS} LEFT JOIN d_calendar ON date_actual = date_time::DATE
    WHERE source = 'increment'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY row_no) = 1
        AND NOT bool_or(date_time::DATE = batch_date) OVER (PARTITION BY uniq_id)
)"""

LATE_ORDER_RECOVERY = f"SELECT * EXCLUDE (row_no) FROM {_MISSED_ORDERS}"

LATE_ORDER_RELOAD = f"""
    WITH sales AS ({_AFTER_ALL_INCREMENTS})
    SELECT * FROM sales
    UNION ALL
    SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount
    FROM {_MISSED_ORDERS} ANTI JOIN sales USING (date_id, item_id, customer_id, city_id) WHERE date_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date_id, item_id, customer_id, city_id ORDER BY batch_date DESC, row_no DESC) = 1"""

WEEKLY_RETENTION = retention_of("f_sales", "date_actual = '2024-12-31'")

RETENTION_UPSERT = f"""
    WITH monday AS ({retention_of("f_sales", "date_actual = '2024-12-30'")}), tuesday AS ({WEEKLY_RETENTION})
    SELECT * FROM tuesday
    UNION ALL
    SELECT * FROM monday ANTI JOIN tuesday USING (period_name, period_id, item_id)"""

RETENTION_BACKFILL = retention_of("f_sales", "isodow(date_actual) = 2")

HISTORY_RELOAD_CYCLE = f"""
    WITH runs(run_no, run_date) AS (VALUES (1, NULL), (2, DATE '2025-12-22'), (3, DATE '2025-12-23'), (4, NULL)),
    written AS (
        SELECT 0 AS written_by, * FROM f_sales
        UNION ALL BY NAME
        SELECT run_no AS written_by, sold.*
        FROM {DELIVERED_SALES} AS sold JOIN runs ON run_date IS NOT DISTINCT FROM batch_date
    ), facts AS (
        SELECT * FROM runs JOIN written ON written_by <= run_no
        QUALIFY written_by = max(written_by) OVER (PARTITION BY run_no, date_id, item_id, customer_id, city_id)
    ), staged AS (
        SELECT batch_date, 'user_order_log' AS table_name, payment_amount::DECIMAL(38,2) AS amount FROM {STAGED_ORDERS}
        UNION ALL SELECT batch_date, 'user_activity_log', quantity FROM ({STAGE_ACTIVITY_LOG})
        UNION ALL SELECT batch_date, 'customer_research', sales_amt FROM customer_research
        UNION ALL SELECT NULL, 'price_log', price FROM ({STAGE_PRICE_LOG})
    ), stored AS (
        SELECT run_no, table_name, amount FROM staged JOIN runs ON run_date IS NOT DISTINCT FROM batch_date
        UNION ALL SELECT run_no, 'f_sales', payment_amount FROM facts
        UNION ALL SELECT unnest([3, 4]), 'f_customer_retention', new_customers_revenue
        FROM ({retention_of("(FROM facts WHERE run_no = 3)", "date_actual = '2025-12-23'")})
        WHERE DATE '2025-12-23' IN (SELECT batch_date FROM user_order_log_inc)
    )
    SELECT run_no, table_name, count(stored.run_no) AS row_count, coalesce(sum(amount), 0) AS control_total
    FROM (
        SELECT run_no, unnest([
            'user_order_log', 'user_activity_log', 'customer_research', 'price_log', 'f_sales', 'f_customer_retention'
        ]) AS table_name FROM runs
    ) LEFT JOIN stored USING (run_no, table_name)
    GROUP BY ALL"""
