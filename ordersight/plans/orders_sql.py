"""Reference SQL for the order-volume analyses (DuckDB dialect, tables as views)."""

# Order ids with a trip row that carries a pickup time.
_DELIVERED = """
delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null')
)
"""

ITEMS_ORDERED = """
SELECT CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza_ordered FROM customer_orders
"""

UNIQUE_ORDERS = """
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_unique_orders FROM customer_orders
"""

DELIVERIES_PER_RUNNER = """
SELECT runner_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS successful_orders
FROM runner_orders
WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null')
GROUP BY runner_id
"""

DELIVERED_PER_PRODUCT = "WITH" + _DELIVERED + """
SELECT n.pizza_name, CAST(COUNT(*) AS BIGINT) AS delivered
FROM customer_orders c
JOIN delivered d ON c.order_id = d.order_id
LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.pizza_id IS NOT NULL
GROUP BY n.pizza_name
"""

CUSTOMER_PRODUCT_MIX = "WITH" + _DELIVERED + """
SELECT c.customer_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS ordered
FROM customer_orders c
JOIN delivered d ON c.order_id = d.order_id
LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.pizza_id IS NOT NULL
GROUP BY c.customer_id, n.pizza_name
"""

CUSTOMER_PRODUCT_MIX_ALL = """
SELECT c.customer_id, n.pizza_name, CAST(COUNT(*) AS BIGINT) AS ordered
FROM customer_orders c
LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.pizza_id IS NOT NULL
GROUP BY c.customer_id, n.pizza_name
"""

LARGEST_DELIVERIES = "WITH" + _DELIVERED + """,
sizes AS (
  SELECT c.order_id, CAST(COUNT(*) AS BIGINT) AS delivered
  FROM customer_orders c JOIN delivered d ON c.order_id = d.order_id
  GROUP BY c.order_id
)
SELECT * FROM sizes WHERE delivered = (SELECT MAX(delivered) FROM sizes)
"""

CHANGE_COUNTS = "WITH" + _DELIVERED + """
SELECT c.customer_id,
  CAST(SUM(CASE WHEN (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null'))
                  OR (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')) THEN 1 ELSE 0 END) AS BIGINT) AS changes,
  CAST(SUM(CASE WHEN (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null'))
                  OR (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')) THEN 0 ELSE 1 END) AS BIGINT) AS no_changes
FROM customer_orders c JOIN delivered d ON c.order_id = d.order_id
GROUP BY c.customer_id
"""

FULLY_CUSTOMISED = "WITH" + _DELIVERED + """
SELECT CAST(COUNT(*) AS BIGINT) AS delivered_with_exclusions_and_extras
FROM customer_orders c JOIN delivered d ON c.order_id = d.order_id
WHERE c.pizza_id IS NOT NULL
  AND c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')
  AND c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')
"""

HOURLY_VOLUME = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(COUNT(*) AS BIGINT) AS volume_ordered_pizza
FROM customer_orders GROUP BY 1
"""

WEEKDAY_VOLUME = """
SELECT strftime(order_time, '%a') AS day_of_week, CAST(COUNT(*) AS BIGINT) AS volume_ordered_pizza
FROM customer_orders GROUP BY 1
"""

WEEKDAY_ORDER_VOLUME = """
SELECT strftime(order_time, '%a') AS day_of_week, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS volume_orders
FROM customer_orders GROUP BY 1
"""

DAILY_ORDER_KPIS = "WITH" + _DELIVERED + """
SELECT CAST(c.order_time AS DATE) AS order_date,
       CAST(COUNT(DISTINCT c.order_id) AS BIGINT) AS orders,
       CAST(COUNT(c.pizza_id) AS BIGINT) AS pizzas,
       CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS delivered_orders,
       CAST(SUM(CASE WHEN d.order_id IS NOT NULL THEN p.price END) AS DECIMAL(22,2)) AS delivered_revenue
FROM customer_orders c
LEFT JOIN delivered d ON c.order_id = d.order_id
LEFT JOIN pizza_prices p ON c.pizza_id = p.pizza_id
GROUP BY 1
"""

PIZZA_SALES_SUMMARY = "WITH" + _DELIVERED + """,
counts AS (
  SELECT c.pizza_id, CAST(COUNT(*) AS BIGINT) AS lines_ordered,
         CAST(COUNT(d.order_id) AS BIGINT) AS lines_delivered
  FROM customer_orders c LEFT JOIN delivered d ON c.order_id = d.order_id
  WHERE c.pizza_id IS NOT NULL
  GROUP BY c.pizza_id
)
SELECT k.pizza_id, n.pizza_name, k.lines_ordered, k.lines_delivered,
       CAST(k.lines_delivered * p.price AS DECIMAL(22,2)) AS delivered_revenue
FROM counts k
LEFT JOIN pizza_names n ON k.pizza_id = n.pizza_id
LEFT JOIN pizza_prices p ON k.pizza_id = p.pizza_id
"""
