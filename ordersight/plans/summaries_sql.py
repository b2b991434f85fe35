"""Reference SQL for the summaries (DuckDB dialect, tables as views)."""

DELIVERY_SERVICE_LEVELS = """
WITH trips AS (SELECT DISTINCT order_id, try_cast(pickup_time AS TIMESTAMP) AS picked, try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INTEGER) AS minutes
               FROM runner_orders WHERE pickup_time NOT IN ('', 'null')),
     orders AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
     doors AS (SELECT date_trunc('month', t)::DATE AS order_month, hour(t)::INTEGER AS hour_of_day, date_diff('minute', t, picked) + minutes AS door
               FROM orders JOIN trips USING (order_id) WHERE minutes > 0 AND picked IS NOT NULL)
SELECT order_month, hour_of_day, count(*) AS deliveries, quantile_disc(door, 0.5) AS median_min,
       list_sort(list(door))[CAST(ceil(count(*) * 90 / 100) AS INTEGER)] AS p90_min, list_sort(list(door))[CAST(ceil(count(*) * 99 / 100) AS INTEGER)] AS p99_min
FROM doors GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES = """
WITH c AS (SELECT customer_id, max(order_date) AS last_visit, count(DISTINCT order_date) AS visits, CAST(coalesce(sum(price), 0) AS BIGINT) AS spend
           FROM purchases LEFT JOIN menu USING (product_id) GROUP BY 1)
SELECT customer_id, last_visit, visits, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""

SALES_CUBE = """
WITH l AS (SELECT date_trunc('month', order_time)::DATE AS order_month, dayofweek(order_time)::INTEGER + 1 AS weekday_number, pizza_id, order_id, customer_id, price
           FROM customer_orders LEFT JOIN pizza_prices USING (pizza_id)
           WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time NOT IN ('', 'null')))
SELECT order_month, weekday_number, pizza_id, grouping(pizza_id) = 1 AS all_pizzas, count(*) AS pizzas, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(price), 0)::DECIMAL(22,2) AS sales
FROM l GROUP BY CUBE (order_month, weekday_number, pizza_id)
"""

ORDER_LINES_RECONCILE = """
WITH both_sides AS (
  SELECT *, 1 AS s, 0 AS r FROM customer_orders WHERE order_time >= '2021-06-01' AND order_time < '2021-07-01'
  UNION ALL SELECT *, 0, 1 FROM customer_orders_resent)
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, CAST(sum(s) AS BIGINT) AS stored_lines, CAST(sum(r) AS BIGINT) AS resent_lines
FROM both_sides GROUP BY ALL HAVING sum(s) <> sum(r)
"""
