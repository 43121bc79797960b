"""DuckDB reference queries for the exact (non-approximate) reports, used to verify results in tests."""

from tallyhouse.plans.sql import (
    CUSTOMER_ACTIONS,
    DATED_SALES,
    DISTINCT_ORDERS,
    EXPORT_ORDERS,
    PURCHASES,
    REVENUE,
    SESSIONS,
)

SALES_STAR_EXPORT = f"""
    SELECT id, date_actual AS sale_day, week_of_year, f_sales.city_id, city_name, customer_id, first_name, last_name,
        item_id, item_name, quantity, payment_amount, {REVENUE}::DECIMAL(31,2) AS revenue
    FROM f_sales
        LEFT JOIN (SELECT city_id, min(city_name) AS city_name FROM d_city GROUP BY city_id) USING (city_id)
        LEFT JOIN d_calendar USING (date_id)
        LEFT JOIN d_customer USING (customer_id)
        LEFT JOIN d_item USING (item_id)"""

REVENUE_ROLLUP = f"""
    SELECT CASE grouping("year", "month", city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
        "year", "month", city_id, count(*) AS sale_rows, count(*) FILTER (payment_amount < 0) AS refund_rows,
        count(DISTINCT customer_id) AS customers, sum(revenue) AS net_revenue
    FROM (SELECT *, year(sale_day)::INT AS "year", month(sale_day)::INT AS "month" FROM {DATED_SALES})
    GROUP BY ROLLUP ("year", "month", city_id) HAVING count(*) > 0"""

CITY_REVENUE_TREND = f"""
    WITH daily AS (
        SELECT city_id, sale_day, coalesce(sum(revenue), 0) AS net_revenue
        FROM (
            SELECT city_id, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
            FROM {DATED_SALES} GROUP BY city_id
        ) LEFT JOIN {DATED_SALES} USING (city_id, sale_day)
        GROUP BY city_id, sale_day
    )
    SELECT *,
        sum(net_revenue) OVER (PARTITION BY city_id ORDER BY sale_day ROWS 6 PRECEDING) AS revenue_7d,
        sum(net_revenue) OVER (PARTITION BY city_id ORDER BY sale_day ROWS 27 PRECEDING) AS revenue_28d,
        lag(net_revenue, 7) OVER (PARTITION BY city_id ORDER BY sale_day) AS week_ago_revenue
    FROM daily"""

MARKET_SHARE_BY_CITY = f"""
    WITH own AS (
        SELECT date_trunc('month', date_time)::DATE AS month_start, city_id,
            sum(quantity) AS units, sum({REVENUE}) AS revenue
        FROM {EXPORT_ORDERS} WHERE date_time IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
    ), market AS (
        SELECT date_trunc('month', date_id)::DATE AS month_start, geo_id AS city_id,
            sum(sales_qty) AS units, sum(sales_amt) AS revenue
        FROM customer_research WHERE date_id IS NOT NULL AND geo_id IS NOT NULL GROUP BY ALL
    )
    SELECT month_start, city_id, coalesce(own.units, 0)::BIGINT AS own_units, coalesce(own.revenue, 0) AS own_revenue,
        coalesce(market.units, 0)::BIGINT AS market_units, coalesce(market.revenue, 0) AS market_revenue,
        CASE WHEN market_revenue > 0 THEN own_revenue::DOUBLE / market_revenue::DOUBLE END AS revenue_share
    FROM own FULL JOIN market USING (month_start, city_id)"""

TOP_ITEMS_BY_CITY_WEEK = f"""
    SELECT week_start, city_id,
        (row_number() OVER (PARTITION BY week_start, city_id ORDER BY net_revenue DESC, item_id))::INT AS "position",
        item_id, item_name, net_revenue
    FROM (SELECT week_start, city_id, item_id, sum(revenue) AS net_revenue FROM {DATED_SALES} GROUP BY ALL)
        LEFT JOIN d_item USING (item_id)
    QUALIFY "position" <= 5"""

ITEM_ABC_CLASSES = f"""
    SELECT item_id, net_revenue, "position", so_far::DOUBLE / overall::DOUBLE AS running_share,
        CASE WHEN (so_far - net_revenue) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - net_revenue) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER ranking AS "position", sum(net_revenue) OVER ranking AS so_far,
            sum(net_revenue) OVER () AS overall
        FROM (SELECT item_id, sum({REVENUE}) AS net_revenue FROM f_sales GROUP BY item_id HAVING net_revenue > 0)
        WINDOW ranking AS (ORDER BY net_revenue DESC, item_id)
    )"""

ITEM_REFUND_RATES = f"""
    SELECT *, CASE WHEN gross_revenue > 0 THEN refunded_value::DOUBLE / gross_revenue::DOUBLE END AS refund_rate
    FROM (
        SELECT month_start, item_id,
            count(*) FILTER (payment_amount > 0) AS purchases, count(*) FILTER (payment_amount < 0) AS refunds,
            coalesce(sum(revenue) FILTER (payment_amount > 0), 0) AS gross_revenue,
            coalesce(sum(-revenue) FILTER (payment_amount < 0), 0) AS refunded_value
        FROM {DATED_SALES} WHERE payment_amount != 0 GROUP BY ALL
    )"""

REFUND_MATCHING = f"""
    WITH known AS (
        FROM {DISTINCT_ORDERS} WHERE date_time IS NOT NULL AND customer_id IS NOT NULL AND item_id IS NOT NULL
    ), shipment AS (
        FROM known WHERE status IS DISTINCT FROM 'refunded'
        QUALIFY row_number() OVER (PARTITION BY customer_id, item_id, date_time ORDER BY uniq_id) = 1
    )
    SELECT refund.uniq_id AS refund_id, refund.customer_id, refund.item_id, shipment.uniq_id AS shipment_id,
        (refund.date_time::DATE - shipment.date_time::DATE)::INT AS days_between,
        refund.payment_amount - shipment.payment_amount AS amount_gap
    FROM known AS refund ASOF LEFT JOIN shipment ON refund.customer_id = shipment.customer_id
        AND refund.item_id = shipment.item_id AND refund.date_time >= shipment.date_time
    WHERE refund.status = 'refunded'"""

PRICE_LIST_DEVIATION = f"""
    SELECT item_id, count(*) AS orders, count(*) - count(lowest) AS unlisted,
        count(*) FILTER (payment_amount < lowest) AS below_list,
        count(*) FILTER (payment_amount > highest) AS above_list,
        coalesce(sum((lowest - payment_amount)::DECIMAL(19,2) * quantity) FILTER (payment_amount < lowest), 0)
            AS discount_total
    FROM {EXPORT_ORDERS}
        LEFT JOIN (SELECT name, min(price) AS lowest, max(price) AS highest FROM price_log GROUP BY name)
        ON name = item_name
    WHERE item_id IS NOT NULL AND payment_amount IS NOT NULL GROUP BY item_id"""

_BASKET_CONTENTS = f"""(
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, city_id, date_time) AS basket, item_id
    FROM {EXPORT_ORDERS}
    WHERE customer_id IS NOT NULL AND city_id IS NOT NULL AND date_time IS NOT NULL AND item_id IS NOT NULL
)"""

ITEMS_BOUGHT_TOGETHER = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS holding, max(basket) OVER () AS overall
        FROM {_BASKET_CONTENTS}
    )
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets,
        baskets / a.holding AS confidence_a_b, baskets / b.holding AS confidence_b_a,
        baskets::DOUBLE * a.overall / (a.holding::DOUBLE * b.holding) AS lift
    FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.item_id < b.item_id
    GROUP BY a.item_id, b.item_id, a.holding, b.holding, a.overall HAVING count(*) >= 3"""

FREQUENT_ITEM_SETS = f"""
    WITH RECURSIVE contents AS (SELECT *, max(basket) OVER () AS overall FROM {_BASKET_CONTENTS}),
    found AS (
        SELECT basket, overall, [item_id] AS item_ids FROM contents
        UNION ALL
        SELECT found.basket, found.overall, list_append(item_ids, item_id)
        FROM found JOIN contents ON found.basket = contents.basket AND item_id > item_ids[-1]
        QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(3, found.overall / 10000)
    )
    SELECT item_ids, len(item_ids)::INT AS set_size, count(*) AS baskets, count(*) / overall AS support
    FROM found WHERE len(item_ids) > 1 GROUP BY item_ids, overall"""

RETENTION_WHOLE_WEEKS = f"""
    SELECT week_start, item_id,
        count(DISTINCT CASE WHEN is_new THEN customer_id END)::INT AS new_customers_count,
        count(DISTINCT CASE WHEN is_returning THEN customer_id END)::INT AS returning_customers_count,
        count(DISTINCT CASE WHEN payment_amount < 0 THEN customer_id END)::INT AS refunded_customer_count,
        coalesce(sum(revenue) FILTER (is_new), 0) AS new_customers_revenue,
        coalesce(sum(revenue) FILTER (is_returning), 0) AS returning_customers_revenue
    FROM (
        SELECT *, week_start = min(week_start) OVER (PARTITION BY customer_id) AS is_new,
            count(*) OVER (PARTITION BY customer_id, week_start) > 1 AS is_returning
        FROM {DATED_SALES}
    )
    GROUP BY week_start, item_id"""

COHORT_RETENTION = f"""
    WITH bought AS (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM {PURCHASES}),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
            date_diff('month', cohort_month, (SELECT max(month_start) FROM bought)) AS months
        FROM bought GROUP BY cohort_month
    )
    SELECT grid.cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention_rate
    FROM (SELECT *, unnest(range(months + 1))::INT AS months_since FROM cohorts) AS grid
        LEFT JOIN bought ON bought.cohort_month = grid.cohort_month
            AND date_diff('month', bought.cohort_month, month_start) = months_since
    GROUP BY grid.cohort_month, months_since, cohort_size"""

CUSTOMER_LIFECYCLE_WEEKLY = f"""
    WITH buyers AS (
        SELECT DISTINCT customer_id, week_start, min(week_start) OVER (PARTITION BY customer_id) AS first_week
        FROM {PURCHASES}
    ), states AS (
        FROM buyers FULL JOIN (SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM buyers)
        USING (customer_id, week_start)
    )
    SELECT week_start, count(first_week) AS active, count(*) FILTER (first_week = week_start) AS first_time,
        count(first_week) FILTER (was_active) AS retained,
        count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned,
        count(was_active) FILTER (first_week IS NULL) AS lapsed
    FROM (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM buyers
    ) LEFT JOIN states USING (week_start)
    GROUP BY week_start"""

CUSTOMER_RFM = f"""
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
    FROM (
        SELECT customer_id, (DATE '2025-03-16' - max(sale_day))::INT AS recency_days,
            count(DISTINCT sale_day) AS purchase_days, sum(revenue) AS spend
        FROM {PURCHASES} WHERE sale_day <= '2025-03-16' GROUP BY customer_id
    )"""

REPURCHASE_INTERVALS = f"""
    SELECT customer_id, count(*) AS purchase_days, max(gap) FILTER (visit = 2) AS first_gap,
        min(gap) AS shortest_gap, max(gap) AS longest_gap, median(gap)::DOUBLE AS median_gap
    FROM (
        SELECT customer_id, (sale_day - lag(sale_day) OVER in_time)::INT AS gap, row_number() OVER in_time AS visit
        FROM (SELECT DISTINCT customer_id, sale_day FROM {PURCHASES})
        WINDOW in_time AS (PARTITION BY customer_id ORDER BY sale_day)
    )
    GROUP BY customer_id HAVING count(*) > 1"""

SECOND_PURCHASE_CURVES = f"""
    WITH waits AS (
        SELECT min(month_start) AS cohort_month, count(DISTINCT sale_day) > 1 AS came_back,
            (coalesce(list_sort(list(DISTINCT sale_day))[2], max(last_day)) - min(sale_day))::INT AS waited
        FROM (SELECT *, max(sale_day) OVER () AS last_day FROM {PURCHASES}) GROUP BY customer_id
    )
    SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY cohort_month ORDER BY "days") AS returned_share
    FROM (
        SELECT cohort_month, "days", count(*) AS waiting, count(*) FILTER (came_back AND waited = "days") AS returned
        FROM (SELECT DISTINCT cohort_month, waited AS "days" FROM waits) JOIN waits USING (cohort_month)
        WHERE waited >= "days" GROUP BY ALL
    )"""

CUSTOMER_REVENUE_BRIDGE = f"""
    WITH spent AS (
        SELECT customer_id, month_start, sum(revenue) AS spend,
            month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
        FROM {PURCHASES} GROUP BY customer_id, month_start
    )
    SELECT month_start, coalesce(sum(earlier), 0) AS previous_revenue,
        coalesce(sum(spend) FILTER (is_first), 0) AS "new",
        coalesce(sum(spend) FILTER (NOT is_first AND earlier IS NULL), 0) AS returned,
        coalesce(sum(spend - earlier) FILTER (spend > earlier), 0) AS grown,
        coalesce(sum(earlier - spend) FILTER (spend < earlier), 0) AS shrunk,
        coalesce(sum(earlier) FILTER (spend IS NULL), 0) AS lapsed, coalesce(sum(spend), 0) AS revenue
    FROM spent FULL JOIN (
        SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spend AS earlier FROM spent
    ) USING (customer_id, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM spent)
    GROUP BY ALL"""

ACTIVITY_SESSION_CONVERSION = f"""
    SELECT visits.customer_id, session_start, session_end, actions, count(uniq_id) AS orders
    FROM {SESSIONS} AS visits
        LEFT JOIN (FROM {DISTINCT_ORDERS} WHERE status IS DISTINCT FROM 'refunded') AS placed
        ON placed.customer_id = visits.customer_id
            AND date_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
    GROUP BY ALL"""

ORDER_LAST_ACTION = f"""
    SELECT placed.uniq_id, placed.customer_id, done.row_no AS action_row_no, action_id,
        (epoch_us(placed.date_time) - epoch_us(done.date_time)) // 1000000 AS seconds_before
    FROM {EXPORT_ORDERS} AS placed LEFT JOIN {CUSTOMER_ACTIONS} AS done ON placed.customer_id = done.customer_id
        AND done.date_time BETWEEN placed.date_time - INTERVAL 24 HOUR AND placed.date_time
    QUALIFY row_number() OVER (PARTITION BY placed.uniq_id ORDER BY done.date_time DESC, done.row_no DESC) = 1"""
