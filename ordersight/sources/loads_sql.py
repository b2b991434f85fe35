"""Reference SQL for the load jobs (DuckDB dialect, raw tables as views)."""

LOYALTY_TABLES_LOAD = """
SELECT 'purchases' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM purchases
UNION ALL SELECT 'menu', CAST(COUNT(*) AS BIGINT) FROM menu
UNION ALL SELECT 'members', CAST(COUNT(*) AS BIGINT) FROM members
"""

DELIVERY_TABLES_LOAD = """
SELECT 'runners' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM runners
UNION ALL SELECT 'customer_orders', CAST(COUNT(*) AS BIGINT) FROM customer_orders
UNION ALL SELECT 'runner_orders', CAST(COUNT(*) AS BIGINT) FROM runner_orders
UNION ALL SELECT 'pizza_names', CAST(COUNT(*) AS BIGINT) FROM pizza_names
UNION ALL SELECT 'pizza_recipes', CAST(COUNT(*) AS BIGINT) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', CAST(COUNT(*) AS BIGINT) FROM pizza_toppings
UNION ALL SELECT 'pizza_prices', CAST(COUNT(*) AS BIGINT) FROM pizza_prices
UNION ALL SELECT 'rating_submissions', CAST(COUNT(*) AS BIGINT) FROM rating_submissions
"""

ORDER_LINES_APPEND = """
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM customer_orders
"""
