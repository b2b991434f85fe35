"""Arrival times: when an order will be there, and which time can safely be promised.

The expected minutes grow with the distance along a straight line. How far orders miss it depends on
the distance too, so each band of distances has its own minutes to add before a time is promised.
This small model is learned from earlier orders, stored, and read back to predict.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import clock_minutes_between
from ordersight.operators.cleaning import delivered_trips
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

# Orders from this day on are predicted from those before it.
FIRST_PREDICTED = dt.date(2021, 7, 1)
# Bands hold equally many orders. The share is that of orders that arrive by the promised time.
BANDS, KEPT_SHARE = 20, 0.9


def arrived_orders(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """``(order_id, order_time, distance_km, actual_min)`` of delivered orders whose trip can be measured.

    ``actual_min`` runs from the order to the door: clock minutes until the pickup, and the
    trip's duration. An order's time is the earliest on its lines.
    """
    trips = delivered_trips(runner_orders).where("distance_km is not null and duration_min > 0")
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    return placed.join(trips, "order_id").select(
        "order_id", "order_time", F.col("distance_km").cast("double").alias("distance_km"),
        (clock_minutes_between("order_time", "pickup_ts") + F.col("duration_min")).alias("actual_min"),
    ).where("actual_min is not null")


def _with_band(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """``orders`` with the ``band`` that ``distance_km`` falls into: the first one also for all shorter distances.

    The few bands travel with the plan.
    """
    every = bands.agg(F.sort_array(F.collect_list(F.struct(*bands.columns)))).scalar()
    reached = F.filter("bands", lambda band: band["from_km"] <= F.col("distance_km"))
    band = F.coalesce(F.try_element_at(reached, F.lit(-1)), F.get("bands", F.lit(0)))
    return orders.withColumn("bands", every).withColumn("band", band).drop("bands")


def learn_arrivals(orders: DataFrame, bands: int = BANDS, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``(from_km, base_min, min_per_km, reserve_min)`` for each band of distances.

    The line is the same for all bands. With ``reserve_min`` added, ``kept_share`` of a band's orders
    arrived in time. A band reaches up to the next one's ``from_km``. No orders give no bands.
    """
    limits = orders.agg(F.percentile_approx("distance_km", [i / bands for i in range(bands)]).alias("limits"))
    starts = limits.select(F.explode(F.array_distinct("limits")).alias("from_km"))
    slope = F.coalesce(F.regr_slope("actual_min", "distance_km"), F.lit(0.0))  # none where all distances are equal
    line = orders.agg(F.struct((F.avg("actual_min") - slope * F.avg("distance_km")).alias("base_min"), slope.alias("min_per_km"))).scalar()
    late = F.col("actual_min") - F.col("line.base_min") - F.col("line.min_per_km") * F.col("distance_km")
    return _with_band(orders, starts).withColumn("line", line).groupBy("band.from_km", "line").agg(
        F.percentile_approx(late, kept_share).alias("reserve_min")).select("from_km", "line.*", "reserve_min")


def promise_arrivals(orders: DataFrame, model: DataFrame) -> DataFrame:
    """``orders`` with ``expected_min`` and ``promised_min``, both NULL under a model without bands."""
    expected = F.col("band.base_min") + F.col("band.min_per_km") * F.col("distance_km")
    return _with_band(orders, model).withColumns(
        {"expected_min": expected, "promised_min": expected + F.col("band.reserve_min")}).drop("band")


# Jobs

def arrival_time_promises_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the orders before ``FIRST_PREDICTED``, store the model and predict all later ones."""
    t = Tables(spark, base_dir)
    out = output_dir(spark, "arrival_time_promises", base_dir)
    orders_path, model_path = posixpath.join(out, "orders"), posixpath.join(out, "model")
    replace_table(arrived_orders(t.customer_orders, t.runner_orders), orders_path)
    orders, later = read_stored(spark, orders_path), F.col("order_time") >= F.lit(FIRST_PREDICTED)
    replace_table(learn_arrivals(orders.where(~later)), model_path)
    return promise_arrivals(orders.where(later), read_stored(spark, model_path)).select(
        "order_id", "order_time", "expected_min", "promised_min", "actual_min")
