"""Reference SQL for fair courier ratings (DuckDB dialect, tables as views)."""

# Orders that count, with the courier, the customer and the rating that holds.
RATED_ORDERS = """
WITH customers AS (SELECT order_id, min(customer_id) AS customer_id FROM customer_orders GROUP BY 1),
     trips AS (SELECT DISTINCT order_id, runner_id FROM runner_orders WHERE pickup_time NOT IN ('', 'null')),
     ratings AS (SELECT order_id, arg_max(rating, (rated_at, rating)) AS rating
                 FROM rating_submissions WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT order_id, runner_id, customer_id, rating FROM customers JOIN trips USING (order_id) JOIN ratings USING (order_id)
"""
