"""Cleaning of order lines and courier trips.

Order lines have no key and identical lines are separate pizzas, so nothing here
deduplicates lines. Trip rows that share an ``order_id`` are copies of one trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import (
    distance_km,
    duration_minutes,
    holds_value,
    id_list,
    null_placeholder,
    pickup_timestamp,
)

LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def clean_order_lines(lines: DataFrame, known_toppings: Column) -> DataFrame:
    """Lines with real NULLs for placeholder text and typed topping-id arrays.

    ``exclusions``/``extras`` become NULL when they are ``''`` or ``'null'`` after trimming
    blanks, otherwise they keep their text. ``exclusion_ids``/``extra_ids`` hold the ids of
    the raw text in text order, repeats kept, never NULL; a token counts only when it is
    ASCII digits naming a key of ``known_toppings`` (see
    :func:`ordersight.operators.lookups.dictionary`).
    """
    return (
        lines.withColumn("_known", known_toppings)
        .select(
            "order_id",
            "customer_id",
            "pizza_id",
            null_placeholder("exclusions", trim=True).alias("exclusions"),
            null_placeholder("extras", trim=True).alias("extras"),
            "order_time",
            id_list("exclusions", F.col("_known")).alias("exclusion_ids"),
            id_list("extras", F.col("_known")).alias("extra_ids"),
        )
    )


def delivered_order_ids(runner_orders: DataFrame) -> DataFrame:
    """``order_id`` of every trip row with a pickup time, copies included.

    Use it as the right side of a ``left_semi`` join: a semi join keeps each left row
    once however many copies match, so no deduplication is needed.
    """
    return runner_orders.where(holds_value("pickup_time")).select("order_id")


def one_row_per_order(runner_orders: DataFrame) -> DataFrame:
    """Trip rows folded to one row per ``order_id``.

    Rows sharing an order id are copies; the fold keeps the greatest row, so the
    result is deterministic even if copies ever differed. A maximum of a struct runs as
    a hash aggregate with map-side folding, unlike a first-row deduplication over text
    columns, which Spark plans as a sort-based aggregate.
    """
    rest = [c for c in runner_orders.columns if c != "order_id"]
    folded = runner_orders.groupBy("order_id").agg(F.max(F.struct(*rest)).alias("_trip"))
    return folded.select("order_id", *[F.col(f"_trip.{c}").alias(c) for c in rest])


def clean_trips(runner_orders: DataFrame) -> DataFrame:
    """One typed row per ``order_id``.

    ``delivered`` tests the raw pickup text (present, not ``''``/``'null'``);
    ``pickup_ts``, ``distance_km`` and ``duration_min`` are NULL where the text does not
    parse; ``cancellation`` placeholders become NULL.
    """
    one_per_order = one_row_per_order(runner_orders)
    return one_per_order.select(
        "order_id",
        "runner_id",
        holds_value("pickup_time").alias("delivered"),
        pickup_timestamp("pickup_time").alias("pickup_ts"),
        distance_km("distance").alias("distance_km"),
        duration_minutes("duration").alias("duration_min"),
        null_placeholder("cancellation").alias("cancellation"),
        F.col("distance").alias("distance_text"),
        F.col("duration").alias("duration_text"),
    )


def delivered_trips(runner_orders: DataFrame) -> DataFrame:
    """Cleaned trips of delivered orders only, one row per order.

    The pickup filter runs before the deduplication so it reaches the Parquet scan.
    """
    return clean_trips(runner_orders.where(holds_value("pickup_time")))


def lines_of_delivered(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order lines whose order was delivered; identical lines all kept."""
    return lines.join(delivered_order_ids(runner_orders), "order_id", "left_semi")


def line_groups(lines: DataFrame) -> DataFrame:
    """Lines folded per (order, customer, order time), with ``lines``: how many.

    Normally an order's lines share customer and order time, so this is one row per
    order; if they disagree each variant keeps its own count, so line-level measures
    stay exact. Partial aggregation folds a large order's lines before the shuffle.
    """
    return lines.groupBy("order_id", "customer_id", "order_time").agg(F.count(F.lit(1)).alias("lines"))
