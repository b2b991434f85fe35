"""Reference SQL (DuckDB dialect) for the planning reports, over the raw tables."""

CUSTOMER_RETENTION_COHORTS = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM purchases),
     firsts AS (SELECT customer_id, min(m) AS c FROM active GROUP BY customer_id),
     sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c)
SELECT c AS cohort_month, datediff('month', c, m)::INT AS months_since, n AS cohort_size,
       count(*) AS active_customers, count(*) / n::DOUBLE AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m, n
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT customer_id, order_date, product_id FROM purchases
               WHERE product_id IN (SELECT product_id FROM menu)),
     visits AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)),
     single AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
     pairs AS (SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS n
               FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date
                    AND a.product_id < b.product_id
               GROUP BY ALL)
SELECT pa AS product_id_a, pb AS product_id_b, ma.product_name AS product_a, mb.product_name AS product_b,
       pairs.n AS visits_together, pairs.n::DOUBLE * visits.n / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN single sa ON sa.product_id = pa JOIN single sb ON sb.product_id = pb
     JOIN menu ma ON ma.product_id = pa JOIN menu mb ON mb.product_id = pb, visits
"""

COURIER_STAFFING_PROFILE = """
WITH trips AS (SELECT order_id, max(try_cast(pickup_time AS TIMESTAMP)) AS s,
                      max(try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INT)) AS mins
               FROM runner_orders GROUP BY order_id),
     counted AS (SELECT s, s + mins * INTERVAL 1 MINUTE AS e FROM trips WHERE s IS NOT NULL AND mins > 0),
     loads AS (SELECT a.s, (SELECT count(*) FROM counted WHERE s <= a.s) - (SELECT count(*) FROM counted WHERE e <= a.s) AS n
               FROM counted a)
SELECT (dayofweek(s) + 1)::INT AS weekday_number, left(dayname(s), 3) AS day_of_week, hour(s)::INT AS hour_of_day,
       count(*) AS pickups, max(n) AS peak_trips, arg_min(s, (-n, s)) AS peak_time
FROM loads GROUP BY ALL
"""

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{source}.{column}' AS source, '{target}' AS target, {column}::BIGINT AS missing_id, count(*) AS occurrences
FROM {source} s WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{column} = s.{column})
GROUP BY {column}"""
    for source, column, target in (
        ("customer_orders", "order_id", "runner_orders"),
        ("runner_orders", "order_id", "customer_orders"),
        ("rating_submissions", "order_id", "customer_orders"),
        ("runner_orders", "runner_id", "runners"),
        ("customer_orders", "pizza_id", "pizza_names"),
        ("customer_orders", "pizza_id", "pizza_recipes"),
        ("customer_orders", "pizza_id", "pizza_prices"),
        ("purchases", "product_id", "menu"),
    )
)

ORDER_LEDGER_BUILD = """
WITH orders AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas,
                       sum(price) AS price
                FROM customer_orders LEFT JOIN pizza_prices USING (pizza_id) WHERE order_id IS NOT NULL GROUP BY order_id),
     trips AS (SELECT DISTINCT order_id, runner_id, coalesce(pickup_time NOT IN ('', 'null'), false) AS delivered,
                      coalesce(try_cast(trim(replace(distance, 'km', '')) AS DECIMAL(30,12)), 0) AS km
               FROM runner_orders WHERE order_id IS NOT NULL),
     paid AS (SELECT *, CASE WHEN delivered THEN coalesce(price, 0) ELSE 0 END::DECIMAL(22,2) AS sales,
                     CASE WHEN delivered THEN round(km * 0.30, 2) ELSE 0 END::DECIMAL(22,2) AS courier_pay
              FROM orders FULL JOIN trips USING (order_id))
SELECT order_id, customer_id, order_time, runner_id,
       CASE WHEN delivered THEN 'delivered' WHEN delivered IS NOT NULL THEN 'cancelled' ELSE 'no trip' END AS outcome,
       coalesce(pizzas, 0) AS pizzas, sales, courier_pay, sales - courier_pay AS margin
FROM paid
"""

# Exact counts that the sketch estimates are held against.
DAILY_AND_WEEKLY_ORDERS_EXACT = """
WITH days AS (SELECT DISTINCT order_time::DATE AS d, order_id FROM customer_orders WHERE order_time IS NOT NULL)
SELECT a.d AS order_date, count(DISTINCT b.order_id) FILTER (b.d = a.d) AS day_orders, count(DISTINCT b.order_id) AS week_orders
FROM (SELECT DISTINCT d FROM days) a JOIN days b ON b.d BETWEEN a.d - 6 AND a.d
GROUP BY a.d
"""
