"""Reference SQL for the trend reports (DuckDB dialect, tables as views)."""

from ordersight.plans.delivery_sql import _PARSED, _round_ratio, _speed_units

RUNNER_WEEKLY_PERFORMANCE = "WITH" + _PARSED + """,
firsts AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
per_order AS (
  SELECT p.runner_id, CAST(date_trunc('week', f.order_time) AS DATE) AS week_start, p.delivered,
         CASE WHEN p.delivered THEN date_diff('minute', f.order_time, p.pickup_ts) END AS wait,
         CASE WHEN p.delivered AND p.duration_min > 0 THEN """ + _speed_units("p.distance_km", "p.duration_min") + """ END AS speed
  FROM parsed p JOIN firsts f ON p.order_id = f.order_id
)
SELECT runner_id, week_start,
       CAST(COUNT(*) AS BIGINT) AS assigned_orders,
       CAST(SUM(CAST(delivered AS INTEGER)) AS BIGINT) AS delivered_orders,
       CAST(COUNT(*) - SUM(CAST(delivered AS INTEGER)) AS BIGINT) AS cancelled_orders,
       CASE WHEN COUNT(wait) > 0 THEN """ + _round_ratio("SUM(wait)", "COUNT(wait)", 2) + """ END AS avg_wait_min,
       CASE WHEN COUNT(speed) > 0 THEN """ + _round_ratio("SUM(speed)", "COUNT(speed) * 1000000000000", 2) + """ END AS avg_speed_km_per_hour
FROM per_order GROUP BY runner_id, week_start
"""

CUSTOMER_ORDER_GAPS = """
WITH days AS (
  SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS day FROM customer_orders WHERE order_time IS NOT NULL
),
gaps AS (
  SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS order_days,
       CASE WHEN COUNT(gap) > 0 THEN """ + _round_ratio("SUM(gap)", "COUNT(gap)", 2) + """ END AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY customer_id
"""

# Exact distinct orders per month: what the estimate approximates.
MONTHLY_UNIQUE_ORDERS_EXACT = """
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""

CANCELLATION_SUMMARY = "WITH" + _PARSED + """,
firsts AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT CAST(date_trunc('week', f.order_time) AS DATE) AS week_start,
       CASE WHEN p.cancellation IS NULL THEN 'Unknown'
            WHEN p.cancellation IN ('Restaurant Cancellation', 'Customer Cancellation') THEN p.cancellation
            ELSE 'Customer note' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS cancelled_orders
FROM parsed p JOIN firsts f ON p.order_id = f.order_id
WHERE NOT p.delivered
GROUP BY 1, 2
"""
