"""ordersight: loyalty, order, delivery and ingredient analytics as Spark DataFrame jobs.

Raw operational tables (purchases, menus, memberships, order lines, courier trips,
pizza lookups and ratings) arrive with placeholder text, id lists stored as text and
measures with mixed units. The package cleans them with Spark's own expressions and
answers questions about spend, favourites, points, order volume, courier performance,
ingredient usage, pricing and ratings.

Layout:

* ``functions`` - column expressions (placeholder tests, id-list parsing, unit parsing,
  minute arithmetic, week labels).
* ``operators`` - reusable DataFrame operators (cleaning, ranking with ties, periods,
  id-list explosion, effective ingredients, pricing, bounded lookups).
* ``plans`` - the analyses, each a function of DataFrames plus a job of
  ``(spark, base_dir)`` that reads the tables under ``base_dir``.
* ``sources`` - table readers with declared schemas and the load jobs that store them.
* ``streaming`` - Structured Streaming jobs that keep hourly volumes and current
  ratings up to date from arriving files.
"""

__version__ = "0.1.0"
