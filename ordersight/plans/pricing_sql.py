"""Reference SQL for the pricing analyses (DuckDB dialect, tables as views)."""

_DELIVERED = """
delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null')
)
"""

# Every line with one row per token of its extras (or one NULL row without extras).
_EXTRA_ROWS = """
lines AS (SELECT row_number() OVER () AS line_id, * FROM customer_orders),
with_parts AS (
  SELECT *, string_split(extras, ',') AS parts FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')
),
token_rows AS (
  SELECT line_id, order_id, customer_id, pizza_id, exclusions, extras, order_time,
         CAST(pos AS INTEGER) AS position, trim(parts[pos]) AS value
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS pos FROM with_parts)
),
extra_rows AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS vid
  FROM (
    SELECT * FROM token_rows
    UNION ALL
    SELECT line_id, order_id, customer_id, pizza_id, exclusions, extras, order_time,
           CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
    FROM lines WHERE extras IS NULL OR extras IN ('', 'null')
  )
)
"""

REVENUE = "WITH" + _DELIVERED + """
SELECT CAST(SUM(p.price) AS DECIMAL(22,2)) AS earnings
FROM customer_orders c
JOIN delivered d ON c.order_id = d.order_id
JOIN pizza_prices p ON c.pizza_id = p.pizza_id
"""

REVENUE_WITH_EXTRAS = "WITH" + _DELIVERED + "," + _EXTRA_ROWS + """,
extra_count AS (
  SELECT COUNT(*) AS n FROM extra_rows e
  JOIN delivered d ON e.order_id = d.order_id
  JOIN pizza_toppings t ON t.topping_id = e.vid
),
base AS (
  SELECT SUM(p.price) AS s FROM customer_orders c
  JOIN delivered d ON c.order_id = d.order_id
  JOIN pizza_prices p ON c.pizza_id = p.pizza_id
)
SELECT CAST(CASE WHEN base.s IS NULL AND extra_count.n = 0 THEN NULL
                 ELSE COALESCE(base.s, 0) + extra_count.n END AS DECIMAL(22,2)) AS earnings
FROM base, extra_count
"""

REVENUE_WITH_EXTRAS_OVERRIDES = "WITH" + _DELIVERED + "," + _EXTRA_ROWS + """,
charges AS (
  SELECT COALESCE(s.surcharge, 1.00) AS charge FROM extra_rows e
  JOIN delivered d ON e.order_id = d.order_id
  JOIN pizza_toppings t ON t.topping_id = e.vid
  LEFT JOIN topping_surcharges s ON s.topping_id = e.vid
  UNION ALL
  SELECT p.price FROM customer_orders c
  JOIN delivered d ON c.order_id = d.order_id
  JOIN pizza_prices p ON c.pizza_id = p.pizza_id
)
SELECT CAST(SUM(charge) AS DECIMAL(22,2)) AS earnings FROM charges
"""

EXTRA_CHARGES_LISTED = "WITH" + _EXTRA_ROWS + """
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, position, value,
       CAST(CASE WHEN vid = 5 THEN 2 WHEN vid IN (1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12) THEN 1 ELSE 0 END
            AS INTEGER) AS additional_cost
FROM extra_rows
"""

EXTRA_CHARGES_ANY = "WITH" + _EXTRA_ROWS + """
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, position, value,
       CAST(CASE WHEN value IS NULL OR value = '' THEN 0 WHEN vid = 5 THEN 2 ELSE 1 END AS INTEGER)
         AS additional_cost
FROM extra_rows
"""

LINE_PRICES = "WITH" + _EXTRA_ROWS + """,
known_extras AS (
  SELECT e.line_id, COUNT(*) AS n FROM extra_rows e JOIN pizza_toppings t ON t.topping_id = e.vid
  GROUP BY e.line_id
)
SELECT l.order_id, l.pizza_id, p.price AS base_price,
       CAST(COALESCE(k.n, 0) * 1.00 AS DECIMAL(12,2)) AS extras_charge,
       CAST(p.price + COALESCE(k.n, 0) * 1.00 AS DECIMAL(13,2)) AS line_total
FROM lines l
LEFT JOIN pizza_prices p ON l.pizza_id = p.pizza_id
LEFT JOIN known_extras k ON k.line_id = l.line_id
"""

NET_PROFIT = "WITH" + _DELIVERED + """,
rev AS (
  SELECT SUM(p.price) AS revenue FROM customer_orders c
  JOIN delivered d ON c.order_id = d.order_id
  JOIN pizza_prices p ON c.pizza_id = p.pizza_id
),
km AS (
  SELECT SUM(TRY_CAST(trim(replace(distance, 'km', '')) AS DECIMAL(30,12))) AS km
  FROM (SELECT order_id, any_value(distance) AS distance FROM runner_orders
        WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null') GROUP BY order_id)
)
SELECT CAST(rev.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(round(km.km * 0.30, 2) AS DECIMAL(22,2)) AS runner_pay,
       CAST(COALESCE(CAST(rev.revenue AS DECIMAL(22,2)), 0) - COALESCE(CAST(round(km.km * 0.30, 2) AS DECIMAL(22,2)), 0)
            AS DECIMAL(23,2)) AS profit
FROM rev, km
"""
