"""Reference SQL for the loyalty analyses, written independently of the Spark code.

Each constant states in plain SQL (DuckDB dialect, tables registered as views under
their own names) what the analysis of the same name returns. Tests run both and
compare the results as bags of rows.
"""

SALES_ENRICHED = """
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, mb.join_date
FROM purchases p
LEFT JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members mb ON p.customer_id = mb.customer_id
"""

CUSTOMER_SPEND = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

VISIT_DAYS = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS days_visited
FROM purchases GROUP BY customer_id
"""

FIRST_PURCHASES = """
WITH priced AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_day FROM priced GROUP BY customer_id
)
SELECT DISTINCT priced.customer_id, priced.product_name
FROM priced JOIN firsts
  ON priced.customer_id = firsts.customer_id AND priced.order_date = firsts.first_day
"""

BEST_SELLER = """
SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS times_ordered
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY times_ordered DESC, m.product_name ASC
LIMIT 1
"""

BEST_SELLERS_WITH_TIES = """
WITH counts AS (
  SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS times_ordered
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY m.product_name
)
SELECT * FROM counts WHERE times_ordered = (SELECT MAX(times_ordered) FROM counts)
"""

CUSTOMER_FAVOURITES = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, CAST(COUNT(*) AS BIGINT) AS times_ordered
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
)
SELECT customer_id, product_name, times_ordered
FROM (SELECT *, MAX(times_ordered) OVER (PARTITION BY customer_id) AS top FROM counts)
WHERE times_ordered = top
"""

FIRST_MEMBER_PURCHASES = """
WITH eligible AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date >= mb.join_date
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_day FROM eligible GROUP BY customer_id
)
SELECT e.customer_id, e.order_date, e.product_name
FROM eligible e JOIN firsts f ON e.customer_id = f.customer_id AND e.order_date = f.first_day
"""

PRE_MEMBER_PRODUCTS = """
SELECT DISTINCT p.customer_id, m.product_name
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
JOIN members mb ON p.customer_id = mb.customer_id
WHERE p.order_date < mb.join_date
"""

PRE_MEMBER_PRODUCTS_LATEST = """
WITH before AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p
  JOIN menu m ON p.product_id = m.product_id
  JOIN members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date < mb.join_date
), lasts AS (
  SELECT customer_id, MAX(order_date) AS last_day FROM before GROUP BY customer_id
)
SELECT DISTINCT b.customer_id, b.order_date, b.product_name
FROM before b JOIN lasts l ON b.customer_id = l.customer_id AND b.order_date = l.last_day
"""

PRE_MEMBER_SPEND = """
SELECT p.customer_id,
       CAST(COUNT(m.product_id) AS BIGINT) AS total_items,
       CAST(SUM(m.price) AS BIGINT) AS spend
FROM purchases p
JOIN members mb ON p.customer_id = mb.customer_id
LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < mb.join_date
GROUP BY p.customer_id
"""

SALE_POINTS = """
SELECT p.customer_id, p.order_date, p.product_id,
       CAST(m.price * 10 * CASE WHEN p.product_id = 1 THEN 2 ELSE 1 END AS BIGINT) AS points
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
"""

LOYALTY_POINTS = """
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN p.product_id = 1 THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

PROMO_POINTS = """
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN p.product_id = 1
                                      OR p.order_date BETWEEN DATE '2021-01-07' AND DATE '2021-01-14'
                                    THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p
JOIN members mb ON p.customer_id = mb.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY p.customer_id
"""

PROMO_POINTS_FIRST_WEEK = """
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN p.product_id = 1
                                      OR p.order_date BETWEEN mb.join_date AND mb.join_date + 6
                                    THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p
JOIN members mb ON p.customer_id = mb.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY p.customer_id
"""

CUSTOMER_LOYALTY_PROFILE = """
WITH per_customer AS (
  SELECT p.customer_id,
         CAST(SUM(m.price) AS BIGINT) AS total_spent,
         CAST(COUNT(DISTINCT p.order_date) AS BIGINT) AS days_visited,
         CAST(SUM(m.price * 10 * CASE WHEN p.product_id = 1 THEN 2 ELSE 1 END) AS BIGINT) AS total_points,
         MIN(p.order_date) AS first_visit,
         MAX(p.order_date) AS last_visit
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id
)
SELECT COALESCE(c.customer_id, mb.customer_id) AS customer_id,
       mb.customer_id IS NOT NULL AS is_member,
       mb.join_date,
       c.total_spent,
       CAST(COALESCE(c.days_visited, 0) AS BIGINT) AS days_visited,
       c.total_points,
       c.first_visit,
       c.last_visit
FROM per_customer c FULL OUTER JOIN members mb ON c.customer_id = mb.customer_id
"""

MEMBER_CONVERSION = """
SELECT mb.customer_id, mb.join_date,
       MIN(p.order_date) AS first_visit,
       CAST(mb.join_date - MIN(p.order_date) AS INTEGER) AS days_to_join,
       CAST(COUNT(CASE WHEN p.order_date < mb.join_date THEN 1 END) AS BIGINT) AS purchases_before_join
FROM members mb LEFT JOIN purchases p ON p.customer_id = mb.customer_id
GROUP BY mb.customer_id, mb.join_date
"""

LOYALTY_SCHEME_COMPARISON = """
WITH schemes(scheme, rate, bonus, promo_start, promo_end, start_date, end_date) AS (VALUES
         ('current', 10, 1, DATE '2021-01-07', DATE '2021-01-14', DATE '2021-01-01', DATE '2021-01-31'),
         ('summer', 10, 4, DATE '2021-07-01', DATE '2021-07-07', DATE '2021-07-01', DATE '2021-07-31'),
         ('whole year', 5, NULL, DATE '2021-12-25', DATE '2021-12-31', DATE '2021-01-01', DATE '2021-12-31'))
SELECT scheme, customer_id,
       sum(price * rate * CASE WHEN product_id = bonus OR order_date BETWEEN promo_start AND promo_end THEN 2 ELSE 1 END)::BIGINT
           AS total_points
FROM purchases JOIN menu USING (product_id) JOIN members USING (customer_id)
     JOIN schemes ON order_date BETWEEN start_date AND end_date
GROUP BY scheme, customer_id
"""
