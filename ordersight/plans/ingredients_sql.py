"""Reference SQL for the ingredient analyses (DuckDB dialect, tables as views).

The SQL numbers lines with ``row_number()`` so each line's tokens can be regrouped;
that is fine for a single-process reference, and the Spark jobs avoid it.
"""

# Numbered lines, one row per token of their exclusions and extras, and parsed ids.
_TOKENS = """
lines AS (
  SELECT row_number() OVER () AS line_id, * FROM customer_orders
),
split_lists AS (
  SELECT line_id, order_id, pizza_id, 'exclusion' AS kind, string_split(exclusions, ',') AS parts
  FROM lines WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')
  UNION ALL
  SELECT line_id, order_id, pizza_id, 'extra' AS kind, string_split(extras, ',') AS parts
  FROM lines WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')
),
positions AS (
  SELECT line_id, order_id, pizza_id, kind, parts, unnest(generate_series(1, len(parts))) AS pos
  FROM split_lists
),
tokens AS (
  SELECT line_id, order_id, pizza_id, kind, CAST(pos AS INTEGER) AS pos, trim(parts[pos]) AS token,
         CASE WHEN regexp_full_match(trim(parts[pos]), '[0-9]+') THEN TRY_CAST(trim(parts[pos]) AS BIGINT) END AS tid
  FROM positions
),
recipe_positions AS (
  SELECT pizza_id, string_split(toppings, ',') AS parts,
         unnest(generate_series(1, len(string_split(toppings, ',')))) AS pos
  FROM pizza_recipes
),
recipe AS (
  SELECT pizza_id, pos,
         CASE WHEN regexp_full_match(trim(parts[pos]), '[0-9]+') THEN TRY_CAST(trim(parts[pos]) AS BIGINT) END AS tid
  FROM recipe_positions
),
recipe_set AS (
  SELECT DISTINCT pizza_id, tid FROM recipe WHERE tid IS NOT NULL
)
"""

_DELIVERED = """
delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time NOT IN ('', 'null')
)
"""

# Per line: what it carries (recipe copy minus its exclusions plus its extras).
_LINE_ITEMS = """
line_base AS (
  SELECT l.line_id, r.tid, 1 AS q FROM lines l JOIN recipe_set r ON l.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM tokens e WHERE e.line_id = l.line_id AND e.kind = 'exclusion' AND e.tid = r.tid)
),
line_adds AS (
  SELECT line_id, tid, 1 AS q FROM tokens WHERE kind = 'extra' AND tid IS NOT NULL
),
line_items AS (
  SELECT i.line_id, i.tid, t.topping_name, SUM(i.q) AS qty
  FROM (SELECT * FROM line_base UNION ALL SELECT * FROM line_adds) i
  JOIN pizza_toppings t ON t.topping_id = i.tid
  GROUP BY i.line_id, i.tid, t.topping_name
)
"""

# Per distinct (order, pizza): one recipe copy, every exclusion and extra of its lines.
_PAIR_ITEMS = """
pairs AS (
  SELECT DISTINCT order_id, pizza_id FROM customer_orders WHERE pizza_id IS NOT NULL
),
pair_base AS (
  SELECT p.order_id, p.pizza_id, r.tid, 1 AS q FROM pairs p JOIN recipe_set r ON p.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM tokens e WHERE e.order_id = p.order_id AND e.pizza_id = p.pizza_id
                    AND e.kind = 'exclusion' AND e.tid = r.tid)
),
pair_adds AS (
  SELECT order_id, pizza_id, tid, 1 AS q FROM tokens
  WHERE kind = 'extra' AND tid IS NOT NULL AND pizza_id IS NOT NULL
),
pair_items AS (
  SELECT i.order_id, i.pizza_id, t.topping_name, SUM(i.q) AS qty
  FROM (SELECT * FROM pair_base UNION ALL SELECT * FROM pair_adds) i
  JOIN pizza_toppings t ON t.topping_id = i.tid
  GROUP BY i.order_id, i.pizza_id, i.tid, t.topping_name
)
"""

_LABEL = "CASE WHEN qty > 1 THEN CAST(qty AS VARCHAR) || 'x' || topping_name ELSE topping_name END"

STANDARD_INGREDIENTS = "WITH" + _TOKENS + """
SELECT r.pizza_id, n.pizza_name,
       COALESCE((SELECT string_agg(t.topping_name, ', ' ORDER BY x.pos)
                 FROM recipe x JOIN pizza_toppings t ON t.topping_id = x.tid
                 WHERE x.pizza_id = r.pizza_id), '') AS toppings
FROM pizza_recipes r LEFT JOIN pizza_names n ON r.pizza_id = n.pizza_id
"""

TOP_EXTRAS = "WITH" + _TOKENS + """,
counts AS (
  SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS count_of_toppings_extra
  FROM tokens k JOIN pizza_toppings t ON t.topping_id = k.tid
  WHERE k.kind = 'extra' GROUP BY t.topping_name
)
SELECT * FROM counts WHERE count_of_toppings_extra = (SELECT MAX(count_of_toppings_extra) FROM counts)
"""

TOP_EXCLUSIONS = "WITH" + _TOKENS + """,
counts AS (
  SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS count_of_toppings_exclusion
  FROM tokens k JOIN pizza_toppings t ON t.topping_id = k.tid
  WHERE k.kind = 'exclusion' GROUP BY t.topping_name
)
SELECT * FROM counts WHERE count_of_toppings_exclusion = (SELECT MAX(count_of_toppings_exclusion) FROM counts)
"""

LINE_LABELS = "WITH" + _TOKENS + """,
named AS (
  SELECT DISTINCT k.line_id, k.kind, t.topping_name
  FROM tokens k JOIN pizza_toppings t ON t.topping_id = k.tid
),
lists AS (
  SELECT line_id, kind, string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_name) AS names
  FROM named GROUP BY line_id, kind
)
SELECT l.order_id, n.pizza_name,
       n.pizza_name
       || COALESCE(' - Exclude ' || e.names, '')
       || COALESCE(' - Extra ' || x.names, '') AS toppings
FROM lines l
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN lists e ON e.line_id = l.line_id AND e.kind = 'exclusion'
LEFT JOIN lists x ON x.line_id = l.line_id AND x.kind = 'extra'
"""

LINE_INGREDIENTS = "WITH" + _TOKENS + "," + _LINE_ITEMS + """
SELECT l.order_id, l.pizza_id, i.topping_name, CAST(i.qty AS BIGINT) AS quantity
FROM line_items i JOIN lines l ON l.line_id = i.line_id
WHERE l.pizza_id IS NOT NULL
"""

INGREDIENT_LISTS_PER_LINE = "WITH" + _TOKENS + "," + _LINE_ITEMS + """,
lists AS (
  SELECT line_id, string_agg(""" + _LABEL + """, ', ' ORDER BY lower(topping_name), topping_name) AS listed
  FROM line_items GROUP BY line_id
)
SELECT l.order_id, l.pizza_id, n.pizza_name || ': ' || COALESCE(s.listed, '') AS ingredient
FROM lines l
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN lists s ON s.line_id = l.line_id
WHERE l.pizza_id IS NOT NULL
"""

INGREDIENT_LISTS = "WITH" + _TOKENS + "," + _PAIR_ITEMS + """,
lists AS (
  SELECT order_id, pizza_id,
         string_agg(""" + _LABEL + """, ', ' ORDER BY lower(topping_name), topping_name) AS ingredient
  FROM pair_items GROUP BY order_id, pizza_id
)
SELECT p.order_id, p.pizza_id, s.ingredient
FROM pairs p LEFT JOIN lists s ON s.order_id = p.order_id AND s.pizza_id = p.pizza_id
"""

INGREDIENT_USAGE = "WITH" + _TOKENS + "," + _PAIR_ITEMS + "," + _DELIVERED + """
SELECT i.topping_name, CAST(SUM(i.qty) AS BIGINT) AS ingredient_count
FROM pair_items i JOIN delivered d ON d.order_id = i.order_id
GROUP BY i.topping_name HAVING SUM(i.qty) > 0
"""

INGREDIENT_USAGE_PER_LINE = "WITH" + _TOKENS + "," + _LINE_ITEMS + "," + _DELIVERED + """
SELECT i.topping_name, CAST(SUM(i.qty) AS BIGINT) AS ingredient_count
FROM line_items i JOIN lines l ON l.line_id = i.line_id JOIN delivered d ON d.order_id = l.order_id
WHERE l.pizza_id IS NOT NULL
GROUP BY i.topping_name HAVING SUM(i.qty) > 0
"""

WEEKLY_TOPPING_USE = "WITH" + _TOKENS + "," + _LINE_ITEMS + "," + _DELIVERED + """
SELECT CAST(date_trunc('week', l.order_time) AS DATE) AS week_start, t.topping_id, CAST(SUM(i.qty) AS BIGINT) AS used
FROM line_items i JOIN lines l ON l.line_id = i.line_id JOIN delivered d ON d.order_id = l.order_id JOIN pizza_toppings t USING (topping_name)
WHERE l.pizza_id IS NOT NULL AND l.order_time IS NOT NULL
GROUP BY 1, 2 HAVING SUM(i.qty) > 0
"""

TOPPING_TOKENS = "WITH" + _TOKENS + """
SELECT k.order_id, k.pizza_id, k.kind, k.pos AS position, k.token, k.tid AS topping_id, t.topping_name
FROM tokens k LEFT JOIN pizza_toppings t ON t.topping_id = k.tid
"""

ORDER_LINES_BAD_TOKENS = "WITH" + _TOKENS + """
SELECT k.kind, k.token, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM tokens k LEFT JOIN pizza_toppings t ON t.topping_id = k.tid
WHERE t.topping_id IS NULL
GROUP BY k.kind, k.token
"""

ORDER_LINES_CLEAN = "WITH" + _TOKENS + """,
known AS (
  SELECT k.line_id, k.kind, list(k.tid ORDER BY k.pos) AS ids
  FROM tokens k JOIN pizza_toppings t ON t.topping_id = k.tid
  GROUP BY k.line_id, k.kind
)
SELECT l.order_id, l.customer_id, l.pizza_id,
       CASE WHEN trim(l.exclusions) IN ('', 'null') THEN NULL ELSE l.exclusions END AS exclusions,
       CASE WHEN trim(l.extras) IN ('', 'null') THEN NULL ELSE l.extras END AS extras,
       l.order_time,
       COALESCE(e.ids, CAST([] AS BIGINT[])) AS exclusion_ids,
       COALESCE(x.ids, CAST([] AS BIGINT[])) AS extra_ids
FROM lines l
LEFT JOIN known e ON e.line_id = l.line_id AND e.kind = 'exclusion'
LEFT JOIN known x ON x.line_id = l.line_id AND x.kind = 'extra'
"""
