"""Reference SQL for arrival times (DuckDB dialect, tables as views)."""

# Delivered orders with a readable distance and duration, and their minutes from order to door.
ARRIVED_ORDERS = """
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY 1),
     trips AS (SELECT DISTINCT order_id, try_cast(pickup_time AS TIMESTAMP) AS picked,
                      try_cast(trim(replace(distance, 'km', '')) AS DOUBLE) AS km,
                      try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INTEGER) AS minutes
               FROM runner_orders WHERE pickup_time NOT IN ('', 'null'))
SELECT order_id, order_time, km AS distance_km, date_diff('minute', order_time, picked) + minutes AS actual_min
FROM placed JOIN trips USING (order_id) WHERE km IS NOT NULL AND minutes > 0
"""
