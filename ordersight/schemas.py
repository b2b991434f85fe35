"""Declared schemas of the raw tables.

Every column is nullable and no key is declared: the raw feeds carry placeholders and
dirty values, and the jobs decide what to keep. Reading with a declared schema also
spares Spark a schema-inference pass over the footers of every file.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, str] = {
    # Loyalty
    "menu": "product_id BIGINT, product_name STRING, price INT",
    "members": "customer_id STRING, join_date DATE",
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT",
    # Delivery
    "runners": "runner_id BIGINT, registration_date DATE",
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "pizza_names": "pizza_id BIGINT, pizza_name STRING",
    "pizza_recipes": "pizza_id BIGINT, toppings STRING",
    "pizza_toppings": "topping_id BIGINT, topping_name STRING",
    "pizza_prices": "pizza_id BIGINT, price DECIMAL(12,2)",
    "topping_surcharges": "topping_id BIGINT, surcharge DECIMAL(12,2)",
    "rating_submissions": "order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ",
    "order_cancellations": "order_id BIGINT, cancelled_at TIMESTAMP_NTZ",
    "trip_corrections": (
        "correction_id BIGINT, order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "customer_orders_resent": (
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"
    ),
}

# Column types the loyalty load stores: ids and prices as 32-bit integers.
LOYALTY_STORED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "purchases": [("customer_id", "string"), ("order_date", "date"), ("product_id", "int")],
    "menu": [("product_id", "int"), ("product_name", "string"), ("price", "int")],
    "members": [("customer_id", "string"), ("join_date", "date")],
}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = (
    "runners",
    "customer_orders",
    "runner_orders",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
    "pizza_prices",
    "rating_submissions",
)
