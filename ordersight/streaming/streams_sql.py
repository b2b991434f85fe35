"""Reference SQL for the streaming jobs' final tables (DuckDB dialect, tables as views)."""

HOURLY_VOLUME_STREAM = """
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM customer_orders WHERE order_time IS NOT NULL
GROUP BY 1, 2
"""

RATING_STREAM_LATEST = """
SELECT order_id, rating, rated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM rating_submissions WHERE rating BETWEEN 1 AND 5
) WHERE rn = 1
"""

STUCK_ORDER_ALERTS = """
WITH placed AS (SELECT order_id, min(order_time) AS placed_at, min(order_time) + INTERVAL 1 HOUR AS due_at FROM customer_orders GROUP BY 1),
     trips AS (SELECT order_id, max(runner_id) AS runner_id,
                      min(CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(pickup_time AS TIMESTAMP) END) AS picked
               FROM runner_orders GROUP BY 1),
     ended AS (SELECT order_id, min(cancelled_at) AS cancelled_at FROM order_cancellations GROUP BY 1)
SELECT order_id, placed_at, due_at, runner_id, least(picked, cancelled_at) AS closed_at
FROM placed LEFT JOIN trips USING (order_id) LEFT JOIN ended USING (order_id)
WHERE due_at <= (SELECT max(order_time) FROM customer_orders) AND (least(picked, cancelled_at) IS NULL OR least(picked, cancelled_at) > due_at)
"""
