"""Reference SQL for the courier histories (DuckDB dialect, tables as views)."""

RATING_TRAINING_ROWS = """
WITH trips AS (SELECT DISTINCT order_id, runner_id, try_cast(pickup_time AS TIMESTAMP) AS picked
               FROM runner_orders WHERE pickup_time NOT IN ('', 'null')),
     valid AS (SELECT DISTINCT s.order_id, s.rating, s.rated_at, t.runner_id, t.picked
               FROM rating_submissions s JOIN trips t USING (order_id) WHERE s.rating BETWEEN 1 AND 5 AND s.rated_at >= t.picked),
     final AS (SELECT order_id, runner_id, picked, arg_max(rating, (rated_at, rating)) AS rating FROM valid GROUP BY ALL),
     earlier AS (SELECT f.order_id, count(*) AS trips FROM final f JOIN trips t ON t.runner_id = f.runner_id AND t.picked < f.picked GROUP BY 1),
     rated AS (SELECT f.order_id, count(*) AS n, avg(v.rating) AS mean, arg_max(v.rating, (v.rated_at, v.rating)) AS last
               FROM final f JOIN valid v ON v.runner_id = f.runner_id AND v.rated_at < f.picked GROUP BY 1)
SELECT f.order_id, f.runner_id, f.picked AS pickup_time, f.rating, coalesce(e.trips, 0) AS trips_before, coalesce(r.n, 0) AS ratings_before,
       r.mean AS mean_rating_before, r.last AS last_rating_before
FROM final f LEFT JOIN earlier e USING (order_id) LEFT JOIN rated r USING (order_id)
"""

COURIER_SHIFTS = """
WITH trips AS (SELECT DISTINCT order_id, runner_id, try_cast(pickup_time AS TIMESTAMP) AS s,
                      try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INTEGER) AS minutes FROM runner_orders),
     spans AS (SELECT order_id, runner_id, s, s + to_minutes(minutes) AS e FROM trips WHERE s IS NOT NULL AND minutes > 0),
     reached AS (SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before,
                        max(e) OVER (PARTITION BY runner_id ORDER BY s, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM spans),
     placed AS (SELECT *, max(CASE WHEN before IS NULL OR s > before + INTERVAL 60 MINUTE THEN s END)
                          OVER (PARTITION BY runner_id ORDER BY s RANGE UNBOUNDED PRECEDING) AS shift_start FROM reached)
SELECT p.runner_id, p.shift_start, max(p.e) AS shift_end, count(*) AS trips,
       CAST(sum(greatest(0, date_diff('second', greatest(p.s, coalesce(p.covered, p.s)), p.e))) AS BIGINT) AS busy_seconds,
       count(*) FILTER (EXISTS (SELECT 1 FROM spans o WHERE o.runner_id = p.runner_id AND o.order_id <> p.order_id AND o.s < p.e AND p.s < o.e)) AS shared_trips
FROM placed p GROUP BY 1, 2
"""
