"""Reference SQL for the delivery and rating analyses (DuckDB dialect, tables as views).

Means are rounded half away from zero with integer arithmetic on sums and counts, so
the reference never depends on binary fractions.
"""


def _round_ratio(num: str, den: str, digits: int = 0) -> str:
    scale = 10 ** digits
    return (
        f"CAST(sign({num}) * ((2 * {scale} * abs({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / {scale}"
    )


# A speed (km per hour) as an exact count of 1e-12 units: the double quotient rounded
# to 12 places (ample for distances with a few decimals over whole minutes), so mean
# speeds can be rounded with integer arithmetic like every other mean.
def _speed_units(distance: str, minutes: str) -> str:
    return f"CAST(round({distance} * 60 / {minutes}, 12) * 1000000000000 AS HUGEINT)"


# One parsed row per trip (copies share an order id and are identical).
_PARSED = """
trips AS (
  SELECT order_id, any_value(runner_id) AS runner_id, any_value(pickup_time) AS pickup_time,
         any_value(distance) AS distance, any_value(duration) AS duration,
         any_value(cancellation) AS cancellation
  FROM runner_orders GROUP BY order_id
),
parsed AS (
  SELECT order_id, runner_id,
         COALESCE(pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null'), false) AS delivered,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_ts,
         TRY_CAST(trim(replace(distance, 'km', '')) AS DECIMAL(30,12)) AS distance_km,
         CAST(TRY_CAST(trim(replace(distance, 'km', '')) AS DECIMAL(30,12)) * 1000000000000 AS HUGEINT) AS units,
         TRY_CAST(regexp_replace(duration, '[^0-9]', '', 'g') AS INTEGER) AS duration_min,
         CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation,
         distance, duration
  FROM trips
)
"""

_RATINGS = """
ratings AS (
  SELECT order_id, rating, rated_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM rating_submissions WHERE rating BETWEEN 1 AND 5
  ) WHERE rn = 1
),
order_ratings AS (
  SELECT r.order_id, p.runner_id, r.rating, r.rated_at
  FROM ratings r JOIN parsed p ON r.order_id = p.order_id WHERE p.delivered
)
"""

WEEKLY_SIGNUPS = """
SELECT CAST(date_trunc('week', registration_date) AS DATE) + 4 AS week,
       CAST(COUNT(*) AS BIGINT) AS runners_signed_up
FROM runners GROUP BY 1
"""

WEEKLY_SIGNUPS_ANCHORED = """
SELECT registration_date - CAST((((registration_date - DATE '2021-01-01') % 7) + 7) % 7 AS INTEGER) AS week,
       CAST(COUNT(*) AS BIGINT) AS runners_signed_up
FROM runners GROUP BY 1
"""

PICKUP_WAIT = "WITH" + _PARSED + """,
waits AS (
  SELECT p.runner_id, date_diff('minute', c.order_time, p.pickup_ts) AS wait
  FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id WHERE p.delivered
)
SELECT runner_id, """ + _round_ratio("SUM(wait)", "COUNT(wait)") + """ AS avg_time
FROM waits GROUP BY runner_id
"""

PICKUP_WAIT_PER_ORDER = "WITH" + _PARSED + """,
waits AS (
  SELECT p.runner_id, date_diff('minute', MIN(c.order_time), MIN(p.pickup_ts)) AS wait
  FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id WHERE p.delivered
  GROUP BY c.order_id, p.runner_id
)
SELECT runner_id, """ + _round_ratio("SUM(wait)", "COUNT(wait)") + """ AS avg_time
FROM waits GROUP BY runner_id
"""

PICKUP_WAIT_ELAPSED = "WITH" + _PARSED + """,
waits AS (
  SELECT p.runner_id,
         CAST(floor((epoch(p.pickup_ts) - epoch(c.order_time)) / 60) AS BIGINT) AS wait
  FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id WHERE p.delivered
)
SELECT runner_id, """ + _round_ratio("SUM(wait)", "COUNT(wait)") + """ AS avg_time
FROM waits GROUP BY runner_id
"""

PREP_TIME_BY_SIZE = "WITH" + _PARSED + """,
per_order AS (
  SELECT c.order_id, CAST(COUNT(*) AS BIGINT) AS pizza_nums,
         CAST(""" + _round_ratio("SUM(date_diff('minute', c.order_time, p.pickup_ts))",
                                  "COUNT(date_diff('minute', c.order_time, p.pickup_ts))") + """ AS BIGINT) AS wait
  FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id WHERE p.delivered
  GROUP BY c.order_id
)
SELECT pizza_nums, """ + _round_ratio("SUM(wait)", "COUNT(wait)") + """ AS avg_time
FROM per_order GROUP BY pizza_nums
"""

CUSTOMER_DISTANCE = "WITH" + _PARSED + """
SELECT c.customer_id, """ + _round_ratio("SUM(p.units)", "COUNT(*) * 1000000000000", 2) + """ AS avg_distance
FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id
WHERE p.delivered AND p.units IS NOT NULL
GROUP BY c.customer_id
"""

CUSTOMER_DISTANCE_PER_ORDER = "WITH" + _PARSED + """,
per_order AS (
  SELECT DISTINCT c.order_id, c.customer_id, p.units
  FROM customer_orders c JOIN parsed p ON c.order_id = p.order_id
  WHERE p.delivered AND p.units IS NOT NULL
)
SELECT customer_id, """ + _round_ratio("SUM(units)", "COUNT(*) * 1000000000000", 2) + """ AS avg_distance
FROM per_order GROUP BY customer_id
"""

DURATION_SPREAD = "WITH" + _PARSED + """
SELECT CAST(MAX(duration_min) - MIN(duration_min) AS INTEGER) AS delivery_time_difference
FROM parsed WHERE delivered
"""

_SPEED = "CASE WHEN p.duration_min > 0 THEN " + _round_ratio("p.units * 60", "CAST(p.duration_min AS HUGEINT) * 1000000000000", 2) + " END"

DELIVERY_SPEED = "WITH" + _PARSED + """
SELECT p.runner_id, p.order_id, """ + _SPEED + """ AS speed_km_per_hour
FROM parsed p WHERE p.delivered
"""

SUCCESS_RATE = "WITH" + _PARSED + """
SELECT runner_id, """ + _round_ratio("100 * SUM(CAST(delivered AS INTEGER))", "COUNT(*)") + """ AS success_delivery_percentage
FROM parsed GROUP BY runner_id
"""

TRIPS_CLEAN = "WITH" + _PARSED + """
SELECT order_id, runner_id, delivered, pickup_ts, CAST(distance_km AS DOUBLE) AS distance_km,
       duration_min, cancellation
FROM parsed
"""

TRIPS_UNPARSED = "WITH" + _PARSED + """
SELECT order_id, runner_id, distance, duration FROM parsed
WHERE delivered AND (distance_km IS NULL OR duration_min IS NULL OR duration_min = 0)
"""

ORDER_RATINGS = "WITH" + _PARSED + "," + _RATINGS + """
SELECT order_id, runner_id, rating, rated_at FROM order_ratings
"""

ORDER_RATINGS_SAMPLE = "WITH" + _PARSED + """
SELECT order_id, runner_id, CAST(((order_id % 5) + 5) % 5 + 1 AS INTEGER) AS rating
FROM parsed WHERE delivered
"""

RATING_SUBMISSIONS_VALIDATE = "WITH" + _PARSED + """
SELECT DISTINCT s.order_id, s.rating, s.rated_at
FROM rating_submissions s JOIN parsed p ON s.order_id = p.order_id
WHERE p.delivered AND s.rating BETWEEN 1 AND 5
"""

DELIVERY_REPORT = "WITH" + _PARSED + "," + _RATINGS + """,
orders AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, CAST(COUNT(*) AS BIGINT) AS n
  FROM customer_orders GROUP BY order_id
)
SELECT o.customer_id, o.order_id, p.runner_id, r.rating, o.order_time, p.pickup_ts AS pickup_time,
       date_diff('minute', o.order_time, p.pickup_ts) AS wait_min, p.duration_min,
       """ + _SPEED + """ AS speed_km_per_hour, o.n AS pizza_count
FROM orders o JOIN parsed p ON o.order_id = p.order_id
LEFT JOIN order_ratings r ON o.order_id = r.order_id
WHERE p.delivered
"""

RUNNER_SCORECARD = "WITH" + _PARSED + "," + _RATINGS + """,
per_runner AS (
  SELECT runner_id, COUNT(*) AS assigned, SUM(CAST(delivered AS INTEGER)) AS deliv,
         SUM(CASE WHEN delivered THEN distance_km END) AS km,
         SUM(CASE WHEN delivered AND duration_min > 0 AND distance_km > 0 THEN """ + _speed_units("distance_km", "duration_min") + """ END) AS speed_units,
         COUNT(CASE WHEN delivered AND duration_min > 0 AND distance_km > 0 THEN """ + _speed_units("distance_km", "duration_min") + """ END) AS speeds
  FROM parsed GROUP BY runner_id
),
rated AS (
  SELECT runner_id, SUM(rating) AS total, COUNT(rating) AS n FROM order_ratings GROUP BY runner_id
),
everyone AS (
  SELECT COALESCE(r.runner_id, p.runner_id) AS runner_id, r.registration_date, p.assigned, p.deliv, p.km,
         p.speed_units, p.speeds
  FROM runners r FULL OUTER JOIN per_runner p ON r.runner_id = p.runner_id
)
SELECT e.runner_id, e.registration_date,
       CAST(COALESCE(e.assigned, 0) AS BIGINT) AS assigned_orders,
       CAST(COALESCE(e.deliv, 0) AS BIGINT) AS delivered_orders,
       CASE WHEN e.assigned > 0 THEN """ + _round_ratio("100 * e.deliv", "e.assigned") + """ END AS success_pct,
       CAST(round(e.km, 2) AS DOUBLE) AS total_km,
       CASE WHEN e.speeds > 0 THEN """ + _round_ratio("e.speed_units", "e.speeds * 1000000000000", 2) + """ END AS avg_speed,
       CASE WHEN rt.n > 0 THEN """ + _round_ratio("rt.total", "rt.n", 2) + """ END AS avg_rating,
       CAST(round(e.km * 0.30, 2) AS DOUBLE) AS pay
FROM everyone e LEFT JOIN rated rt ON e.runner_id = rt.runner_id
"""
