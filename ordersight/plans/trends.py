"""Trend reports built on the cleaned tables: weekly courier performance, cancellation
reasons per week, gaps between a customer's orders, and monthly distinct orders from
mergeable daily sketches.

Scale notes: each report reduces before it ranks or windows. Weekly figures group
one row per order; order gaps run a window per customer over that customer's distinct
order days (bounded by the calendar, not by how many lines it orders); monthly counts
merge fixed-size daily sketches instead of recounting order ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions import clock_minutes_between
from ordersight.functions.numeric import round_ratio
from ordersight.operators.cleaning import clean_trips
from ordersight.sources.tables import Tables

SKETCH_LG_K = 16


def runner_weekly_performance(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per courier and Monday-to-Sunday week of the order: assignments, deliveries,
    cancellations, mean pickup wait (clock minutes, each order once) and mean speed.

    An order's week and wait use its earliest order time; orders without lines have
    no order time and are left out. Means are rounded to 2 places.
    """
    first_times = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    trips = clean_trips(runner_orders).join(first_times, "order_id")
    delivered = F.col("delivered")
    wait = F.when(delivered, clock_minutes_between("order_time", "pickup_ts"))
    speed = F.when(delivered & (F.col("duration_min") > 0), F.col("distance_km") * F.lit(60) / F.col("duration_min"))
    weekly = trips.groupBy("runner_id", F.trunc(F.to_date("order_time"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(wait).alias("_wait"),
        F.count(wait).alias("_waits"),
        F.avg(speed).alias("_speed"),
    )
    return weekly.select(
        "runner_id",
        "week_start",
        "assigned_orders",
        "delivered_orders",
        (F.col("assigned_orders") - F.col("delivered_orders")).alias("cancelled_orders"),
        round_ratio(F.col("_wait"), F.col("_waits"), 2).alias("avg_wait_min"),
        F.round(F.col("_speed"), 2).cast("double").alias("avg_speed_km_per_hour"),
    )


def customer_order_gaps(lines: DataFrame) -> DataFrame:
    """Per delivery customer: distinct order days, mean and longest gap in days between
    consecutive order days (NULL with a single day)."""
    days = lines.select("customer_id", F.to_date("order_time").alias("day")).where(F.col("day").isNotNull()).distinct()
    gap = F.datediff(F.col("day"), F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    gaps = days.withColumn("gap", gap)
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        round_ratio(F.sum("gap"), F.count("gap"), 2).alias("avg_gap_days"),
        F.max("gap").alias("longest_gap_days"),
    )


# Cancellation texts the courier app sends as fixed reasons; any other text is a
# customer's own note.
FIXED_CANCELLATION_REASONS = ("Restaurant Cancellation", "Customer Cancellation")


def cancellation_summary(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Undelivered orders per Monday-to-Sunday week of the order and reason.

    ``reason`` is the fixed reason text when the app sent one, 'Customer note' for any
    other text, and 'Unknown' when the order was not delivered but carries no reason.
    An order's week uses its earliest order time; orders without lines are left out.
    """
    first_times = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    undelivered = clean_trips(runner_orders).where(~F.col("delivered")).join(first_times, "order_id")
    reason = (
        F.when(F.col("cancellation").isNull(), F.lit("Unknown"))
        .when(F.col("cancellation").isin(*FIXED_CANCELLATION_REASONS), F.col("cancellation"))
        .otherwise(F.lit("Customer note"))
    )
    return undelivered.groupBy(
        F.trunc(F.to_date("order_time"), "week").alias("week_start"), reason.alias("reason")
    ).agg(F.count(F.lit(1)).alias("cancelled_orders"))


def daily_order_sketches(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per order date, a HyperLogLog sketch of its order ids (a few tens of KB each).

    Sketches can be stored and merged for any date range with ``hll_union_agg``.
    """
    return lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.hll_sketch_agg("order_id", lg_k).alias("order_sketch")
    )


def monthly_unique_orders_approx(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct orders per calendar month, merged from daily sketches."""
    daily = daily_order_sketches(lines, lg_k)
    return daily.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).cast("bigint").alias("unique_orders")
    )


# Jobs

def runner_weekly_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return runner_weekly_performance(t.customer_orders, t.runner_orders)


def cancellation_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cancellation_summary(t.customer_orders, t.runner_orders)


def customer_order_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_gaps(Tables(spark, base_dir).customer_orders)


def monthly_unique_orders_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_unique_orders_approx(Tables(spark, base_dir).customer_orders)
