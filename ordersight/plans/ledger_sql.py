"""Reference SQL for the corrected ledger (DuckDB dialect, tables as views)."""

from ordersight.plans.planning_sql import ORDER_LEDGER_BUILD

# The ledger of trips in which each corrected one is replaced by its last correction.
ORDER_LEDGER_CORRECT = """
WITH last AS (SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM trip_corrections
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY correction_id DESC) = 1),
     corrected AS (SELECT * FROM runner_orders WHERE order_id NOT IN (SELECT order_id FROM last) UNION ALL SELECT * FROM last),
""" + ORDER_LEDGER_BUILD.replace("FROM runner_orders", "FROM corrected").replace("\nWITH ", "     ", 1)
