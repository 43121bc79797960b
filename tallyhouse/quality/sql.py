"""DuckDB SQL reference implementations of the data quality audits, used to verify results in tests."""

from tallyhouse.plans.sql import (
    DATED_SALES,
    DELIVERED_ORDERS,
    DELIVERED_SALES,
    HAS_NULL,
    IS_ON_TIME,
    IS_OVERLONG,
    IS_VALID,
    ORDER_COLUMNS,
    STAGED_ORDERS,
)
from tallyhouse.sources.sql import SPLIT_LINES

CSV_FILE_AUDIT = rf"""
    WITH feeds(feed, index_fields, has_header, column_list) AS (VALUES
        ('user_order_log', 1, true, '{ORDER_COLUMNS}'),
        ('user_activity_log', 1, true, 'uniq_id, action_id, customer_id, date_time, quantity'),
        ('customer_research', 0, true, 'date_id, category_id, geo_id, sales_qty, sales_amt'),
        ('price_log', 0, false, 'name, price')
    ), lines AS (
        SELECT run_id, file_name, line_text, fields, NOT (is_first AND has_header) AS is_data,
            regexp_split_to_array(column_list, ',\s*') AS expected,
            CASE WHEN has_header THEN header ELSE expected END AS layout,
            coalesce(layout[index_fields + 1:], []) AS found
        FROM {SPLIT_LINES} JOIN feeds ON file_name IN (feed || '.csv', feed || '_inc.csv')
    )
    SELECT run_id, file_name,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND line_text = '') AS blank_lines,
        count(*) FILTER (is_data AND line_text != '' AND coalesce(len(fields) != len(layout), true)) AS broken_lines,
        list_sort([name FOR name IN expected IF NOT list_contains(found, name)]) AS missing_columns,
        list_sort(list_distinct([name FOR name IN found IF NOT list_contains(expected, name)])) AS unknown_columns
    FROM lines GROUP BY run_id, file_name, expected, found"""

INCREMENT_RUN_PLAN = """
    SELECT *,
        CASE WHEN order_rows = 0 THEN 'fail' WHEN isodow(business_date) = 2 THEN 'load_and_retention' ELSE 'load' END
            AS action
    FROM (
        SELECT business_date,
            (SELECT count(*) FROM user_order_log_inc WHERE batch_date = business_date) AS order_rows,
            (SELECT count(*) FROM user_activity_log WHERE batch_date = business_date) AS activity_rows,
            (SELECT count(*) FROM customer_research WHERE batch_date = business_date) AS research_rows
        FROM (
            SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS business_date
            FROM user_order_log_inc
        )
    )"""

ORDER_CONSTRAINT_VIOLATIONS = f"""
    WITH cells AS (
        FROM (SELECT source, row_no, COLUMNS(* EXCLUDE (source, row_no))::VARCHAR FROM {DELIVERED_ORDERS})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({ORDER_COLUMNS}))
    )
    SELECT source, row_no, column_name, 'null' AS rule FROM cells
    WHERE cell IS NULL AND column_name IN ('uniq_id', 'date_time', 'city_id', 'customer_id', 'item_id')
    UNION ALL
    SELECT source, row_no, column_name, 'too_long' FROM cells
    WHERE length(cell) > CASE WHEN column_name = 'uniq_id' THEN 32 WHEN column_name = 'status' THEN 15
        WHEN column_name LIKE '%name' THEN 100 END
    UNION ALL
    SELECT source, row_no, 'date_time', 'no_calendar_day'
    FROM {DELIVERED_ORDERS} ANTI JOIN d_calendar ON date_actual = date_time::DATE
    WHERE date_time IS NOT NULL"""

REPEATED_ORDER_IDS = f"""
    SELECT uniq_id, count(*) AS copies, count(DISTINCT (source, batch_date)) AS deliveries,
        count(DISTINCT (date_time, city_id, customer_id, item_id, quantity, payment_amount, status)) AS variants
    FROM {DELIVERED_ORDERS} WHERE uniq_id IS NOT NULL GROUP BY uniq_id HAVING count(*) > 1"""

SALE_KEY_CONFLICTS = f"""
    SELECT source, date_time::DATE AS sale_day, item_id, customer_id, city_id,
        count(*) AS orders, count(*) FILTER (status = 'refunded') AS refunds, max(row_no) AS winning_row_no
    FROM {STAGED_ORDERS} WHERE {IS_ON_TIME} GROUP BY ALL HAVING count(*) > 1"""

DELIVERY_COLUMN_PROFILE = f"""
    SELECT batch_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(DISTINCT cell) AS distinct_count,
        CASE WHEN column_name IN ('uniq_id', 'status') OR column_name LIKE '%name' THEN max(length(cell)) END::INT
            AS max_length
    FROM (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date))::VARCHAR FROM user_order_log_inc)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({ORDER_COLUMNS}))
    GROUP BY batch_date, column_name"""

DELIVERY_DRIFT = f"""
    WITH fresh AS (
        SELECT * FROM {DELIVERED_ORDERS} AS sent
        WHERE batch_date IS NULL OR NOT EXISTS (FROM user_order_log AS known WHERE known.uniq_id = sent.uniq_id)
    ), amounts AS (
        SELECT batch_date, feature, count(*) AS n, avg(ln(amount)) AS mean, var_pop(ln(amount)) AS variance
        FROM (SELECT batch_date, payment_amount::DOUBLE AS price, quantity::DOUBLE AS quantity FROM fresh)
            UNPIVOT (amount FOR feature IN (price, quantity))
        WHERE amount > 0 GROUP BY ALL
    ), clocks AS (
        SELECT batch_date, count(*) AS n, atan2(avg(sin(angle)), avg(cos(angle))) * 12 / pi() AS peak,
            0.5 / (avg(sin(angle)) ** 2 + avg(cos(angle)) ** 2) AS variance
        FROM (
            SELECT DISTINCT batch_date, customer_id, date_time,
                (60 * hour(date_time) + minute(date_time)) * pi() / 720 AS angle
            FROM fresh WHERE date_time IS NOT NULL
        ) GROUP BY ALL
    ), shifts AS (
        SELECT seen.batch_date, feature, seen.n, seen.mean - usual.mean AS moved, 0.03 AS tolerated,
            sqrt(usual.variance / seen.n + usual.variance / usual.n) AS noise
        FROM amounts AS seen JOIN (FROM amounts WHERE batch_date IS NULL) AS usual USING (feature)
        UNION ALL
        SELECT seen.batch_date, 'time_of_day', seen.n, (seen.peak - usual.peak + 36) % 24 - 12, 0.25,
            sqrt(usual.variance / seen.n + usual.variance / usual.n) * 12 / pi()
        FROM clocks AS seen JOIN clocks AS usual ON usual.batch_date IS NULL
    )
    SELECT batch_date, feature, n AS observations, round(moved, 6) AS shift, round(noise, 6) AS standard_error,
        abs(moved) > tolerated + 3 * noise AS drifted
    FROM shifts WHERE batch_date IS NOT NULL"""

STRICT_BATCH_GATE = f"""
    WITH kept AS (
        SELECT * FROM user_order_log_inc
        QUALIFY row_number() OVER (PARTITION BY batch_date, uniq_id ORDER BY row_no) = 1
    ), disputed AS (
        SELECT batch_date FROM kept ANTI JOIN d_customer USING (customer_id) WHERE customer_id IS NOT NULL
        GROUP BY batch_date, customer_id HAVING count(DISTINCT (first_name, last_name)) > 1
        UNION ALL
        SELECT batch_date FROM kept ANTI JOIN d_item USING (item_id) WHERE item_id IS NOT NULL
        GROUP BY batch_date, item_id HAVING count(DISTINCT [item_name]) > 1
    ), shared AS (
        SELECT batch_date FROM kept
        WHERE date_time::DATE = batch_date AND item_id IS NOT NULL AND customer_id IS NOT NULL AND city_id IS NOT NULL
        GROUP BY batch_date, item_id, customer_id, city_id HAVING count(*) > 1
    )
    SELECT *, null_rows + overlong_rows + name_conflicts + key_conflicts + no_calendar_rows = 0 AS accepted
    FROM (
        SELECT batch_date, count(*) FILTER ({HAS_NULL}) AS null_rows, count(*) FILTER ({IS_OVERLONG}) AS overlong_rows,
            (SELECT count(*) FROM disputed WHERE disputed.batch_date = kept.batch_date) AS name_conflicts,
            (SELECT count(*) FROM shared WHERE shared.batch_date = kept.batch_date) AS key_conflicts,
            count(*) FILTER (date_time::DATE = batch_date AND date_id IS NULL) AS no_calendar_rows
        FROM kept LEFT JOIN d_calendar ON date_actual = batch_date
        GROUP BY batch_date
    )"""

DIMENSION_NAME_CONFLICTS = f"""
    WITH logged AS (
        SELECT 'city' AS dimension, city_id AS member_id, [city_name] AS spelling FROM {DELIVERED_ORDERS}
        UNION ALL SELECT 'customer', customer_id, [first_name, last_name] FROM {DELIVERED_ORDERS}
        UNION ALL SELECT 'item', item_id, [item_name] FROM {DELIVERED_ORDERS}
    ), kept AS (
        SELECT 'city' AS dimension, city_id AS member_id, [city_name] AS spelling FROM d_city
        UNION ALL SELECT 'customer', customer_id, [first_name, last_name] FROM d_customer
        UNION ALL SELECT 'item', item_id, [item_name] FROM d_item
    )
    SELECT dimension, member_id, count(DISTINCT spelling) AS spellings, bool_or(is_kept) AS is_stored,
        count(*) FILTER (NOT is_known) AS differing_rows
    FROM (
        SELECT *, bool_or(is_kept) OVER (PARTITION BY dimension, member_id, spelling) AS is_known
        FROM (SELECT *, false AS is_kept FROM logged UNION ALL SELECT *, true FROM kept)
    )
    WHERE member_id IS NOT NULL GROUP BY ALL HAVING spellings > 1"""

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN {dimension} ON {table}.{column} = {dimension}.{key}
    WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, dimension, key in [
        *(
            (table, f"{entity}_id", f"d_{entity}", f"{entity}_id")
            for table in ("f_sales", "user_order_log", "user_order_log_inc")
            for entity in ("customer", "item", "city")
        ),
        ("f_sales", "date_id", "d_calendar", "date_id"),
        ("user_activity_log", "customer_id", "d_customer", "customer_id"),
        ("customer_research", "geo_id", "d_city", "city_id"),
    ]
)

LOAD_RECONCILIATION = f"""
    WITH checked AS (
        SELECT *, CASE
            WHEN uniq_id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY batch_date, uniq_id) THEN 'repeated'
            WHEN NOT ({IS_VALID}) THEN 'invalid'
            WHEN NOT {IS_ON_TIME} THEN 'other_day'
            WHEN date_id IS NULL THEN 'no_calendar_day'
        END AS fault
        FROM {DELIVERED_ORDERS} LEFT JOIN d_calendar ON date_actual = date_time::DATE
    ), classed AS (
        SELECT batch_date,
            coalesce(fault, CASE WHEN row_no < max(row_no) OVER rivals THEN 'superseded' ELSE 'loaded' END) AS fate
        FROM checked
        WINDOW rivals AS (PARTITION BY batch_date, fault, date_id, item_id, customer_id, city_id)
    )
    SELECT batch_date, count(*) AS delivered,
        count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'invalid') AS invalid,
        count(*) FILTER (fate = 'other_day') AS other_day,
        count(*) FILTER (fate = 'no_calendar_day') AS no_calendar_day,
        count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'loaded') AS loaded
    FROM classed GROUP BY batch_date"""

_IS_UNCHANGED = """(sent.quantity IS NOT DISTINCT FROM f_sales.quantity
    AND sent.payment_amount IS NOT DISTINCT FROM f_sales.payment_amount)"""

EXPORT_MART_RECONCILIATION = f"""
    SELECT date_id, count(*) FILTER (id IS NULL) AS only_export, count(*) FILTER (source IS NULL) AS only_mart,
        count(source) FILTER (id IS NOT NULL AND {_IS_UNCHANGED}) AS matching,
        count(source) FILTER (id IS NOT NULL AND NOT {_IS_UNCHANGED}) AS differing,
        coalesce(sum(sent.payment_amount), 0) - coalesce(sum(f_sales.payment_amount), 0) AS amount_gap
    FROM (FROM {DELIVERED_SALES} WHERE source = 'export') AS sent
        FULL JOIN f_sales USING (date_id, item_id, customer_id, city_id)
    GROUP BY ALL HAVING count(source) > 0"""

F_SALES_CHANGE_SET = f"""
    SELECT date_id, item_id, customer_id, city_id,
        CASE WHEN id IS NULL THEN 'insert' WHEN {_IS_UNCHANGED} THEN 'unchanged' ELSE 'update' END AS action,
        id AS stored_id, f_sales.quantity AS old_quantity, f_sales.payment_amount AS old_amount,
        sent.quantity AS new_quantity, sent.payment_amount AS new_amount
    FROM {DELIVERED_SALES} AS sent LEFT JOIN f_sales USING (date_id, item_id, customer_id, city_id)
    WHERE source = 'increment'"""

DAILY_SALES_ANOMALIES = f"""
    WITH daily AS (
        SELECT sale_day, count(id) AS sale_rows
        FROM (
            SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
            FROM {DATED_SALES}
        ) LEFT JOIN {DATED_SALES} USING (sale_day)
        GROUP BY sale_day
    )
    SELECT *, CASE WHEN sale_rows > 2 * baseline THEN 'high' WHEN sale_rows < baseline / 2 THEN 'low' ELSE 'normal' END
        AS flag
    FROM (
        SELECT daily.sale_day, daily.sale_rows, median(past.sale_rows)::DOUBLE AS baseline
        FROM daily JOIN daily AS past ON daily.sale_day - past.sale_day IN (7, 14, 21, 28)
        GROUP BY ALL HAVING count(*) = 4
    )"""
