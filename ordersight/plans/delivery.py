"""Courier and delivery analyses: sign-ups, pickup waits, distances, speeds, success.

Trip rows sharing an order id are copies of one trip, so trips are reduced to one row
per order before any measure is taken. Measures arrive as text and are parsed once
(see :func:`ordersight.operators.cleaning.clean_trips`); unparsable text gives NULL.

Waits count clock-minute boundaries by default (pickup truncated to the minute minus
order time truncated to the minute); the elapsed variant counts whole elapsed minutes.

Scale notes: lines are folded to one row per (order, customer, order time) with a line
count before they meet the trips, so the join pairs about one row per order on each
side and a pizza-weighted mean is ``sum(value * lines) / sum(lines)``: exactly the
per-line mean without joining every line. Means are rounded with exact integer
arithmetic. Where one order holds lines with different customers or order times, an
order-level figure takes the earliest order time and the smallest customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import anchored_period_start, clock_minutes_between, elapsed_minutes_between, week_friday
from ordersight.functions.numeric import round_ratio, scaled_units
from ordersight.operators.cleaning import clean_trips, delivered_trips, line_groups
from ordersight.plans.ratings import order_ratings
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

SIGNUP_ANCHOR = dt.date(2021, 1, 1)
PAY_PER_KM = "0.30"
# Decimal places kept when a distance is turned into exact integer units.
DISTANCE_UNITS = 12


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Sign-ups per Monday-to-Sunday week, labelled by the week's Friday."""
    return runners.groupBy(week_friday("registration_date").alias("week")).agg(
        F.count(F.lit(1)).alias("runners_signed_up")
    )


def weekly_signups_anchored(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day period aligned to ``anchor``, labelled by the period's first day."""
    return runners.groupBy(anchored_period_start("registration_date", anchor).alias("week")).agg(
        F.count(F.lit(1)).alias("runners_signed_up")
    )


def delivered_line_groups(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Line groups of delivered orders (see ``line_groups``) with their trip's measures."""
    return line_groups(lines).join(delivered_trips(runner_orders), "order_id")


def delivered_orders_with_lines(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order that has lines: trip measures plus line summary.

    The regrouping by order follows the join on ``order_id``, whose partitioning it
    reuses, so it adds no shuffle.
    """
    trip_columns = ["runner_id", "pickup_ts", "distance_km", "duration_min"]
    return delivered_line_groups(lines, runner_orders).groupBy("order_id", *trip_columns).agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.sum("lines").alias("lines"),
    )


def _wait(minutes: str):
    if minutes == "clock":
        return clock_minutes_between("order_time", "pickup_ts")
    if minutes == "elapsed":
        return elapsed_minutes_between("order_time", "pickup_ts")
    raise ValueError(f"minutes must be 'clock' or 'elapsed', not {minutes!r}")


def pickup_wait(lines: DataFrame, runner_orders: DataFrame, grain: str = "line", minutes: str = "clock") -> DataFrame:
    """Mean minutes from order to pickup per courier, rounded to a whole number.

    ``grain="line"`` weights each order by its pizzas; ``grain="order"`` counts each
    order once. ``minutes`` is ``"clock"`` or ``"elapsed"``.
    """
    if grain == "line":
        rows, weight = delivered_line_groups(lines, runner_orders), F.col("lines")
    elif grain == "order":
        rows, weight = delivered_orders_with_lines(lines, runner_orders), F.lit(1).cast("bigint")
    else:
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    orders = rows.withColumn("wait", _wait(minutes))
    return orders.groupBy("runner_id").agg(
        round_ratio(F.sum(F.col("wait") * weight), F.sum(F.when(F.col("wait").isNotNull(), weight)), 0).alias("avg_time")
    )


def prep_time_by_size(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order wait by the number of pizzas in the order, in whole minutes.

    An order's wait is the mean of its lines' waits rounded to a whole number; the
    order waits are then averaged per size and rounded again.
    """
    groups = delivered_line_groups(lines, runner_orders).withColumn("wait", _wait("clock"))
    orders = groups.groupBy("order_id").agg(
        F.sum("lines").alias("pizza_nums"),
        round_ratio(
            F.sum(F.col("wait") * F.col("lines")), F.sum(F.when(F.col("wait").isNotNull(), F.col("lines"))), 0
        ).cast("bigint").alias("wait"),
    )
    return orders.groupBy("pizza_nums").agg(round_ratio(F.sum("wait"), F.count("wait"), 0).alias("avg_time"))


def customer_distance(lines: DataFrame, runner_orders: DataFrame, grain: str = "line") -> DataFrame:
    """Mean delivery distance per customer in km, to 2 places.

    ``grain="line"`` weights each order by its pizzas; ``grain="order"`` counts each
    order once. Orders without a parsed distance are left out.
    """
    if grain not in ("line", "order"):
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    groups = delivered_line_groups(lines, runner_orders).where(F.col("distance_km").isNotNull())
    units = scaled_units("distance_km", DISTANCE_UNITS)
    if grain == "line":
        weight = F.col("lines")
    else:
        groups = groups.select("order_id", "customer_id", "distance_km").distinct()
        weight = F.lit(1).cast("bigint")
    return groups.groupBy("customer_id").agg(
        round_ratio(F.sum(units * weight), F.sum(weight) * F.lit(10 ** DISTANCE_UNITS), 2).alias("avg_distance")
    )


def duration_spread(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest parsed duration over delivered orders. One row; NULL if none."""
    trips = delivered_trips(runner_orders)
    return trips.agg((F.max("duration_min") - F.min("duration_min")).cast("int").alias("delivery_time_difference"))


def speed_km_per_hour(distance="distance_km", duration="duration_min"):
    """``distance * 60 / duration`` to 2 places, exactly; NULL for a missing or zero part."""
    d = F.col(distance) if isinstance(distance, str) else distance
    m = F.col(duration) if isinstance(duration, str) else duration
    units = scaled_units(d, DISTANCE_UNITS)
    return F.when(m > 0, round_ratio(units * 60, m.cast("bigint") * F.lit(10 ** DISTANCE_UNITS), 2))


def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Speed of each delivered order in km per hour."""
    return delivered_trips(runner_orders).select("runner_id", "order_id", speed_km_per_hour().alias("speed_km_per_hour"))


def success_rate(runner_orders: DataFrame) -> DataFrame:
    """Delivered share of each courier's distinct orders, in whole percent."""
    trips = clean_trips(runner_orders)
    return trips.groupBy("runner_id").agg(
        round_ratio(F.count_if("delivered") * 100, F.count(F.lit(1)), 0).alias("success_delivery_percentage")
    )


def trips_unparsed(runner_orders: DataFrame) -> DataFrame:
    """Delivered trips whose distance or duration cannot be read, or whose duration is 0."""
    trips = delivered_trips(runner_orders)
    bad = F.col("distance_km").isNull() | F.col("duration_min").isNull() | (F.col("duration_min") == 0)
    return trips.where(bad).select(
        "order_id", "runner_id", F.col("distance_text").alias("distance"), F.col("duration_text").alias("duration")
    )


def trips_cleaned(runner_orders: DataFrame) -> DataFrame:
    """The cleaned trips table: one typed row per order."""
    return clean_trips(runner_orders).select(
        "order_id",
        "runner_id",
        "delivered",
        "pickup_ts",
        F.col("distance_km").cast("double").alias("distance_km"),
        "duration_min",
        "cancellation",
    )


def delivery_report(lines: DataFrame, runner_orders: DataFrame, submissions: DataFrame) -> DataFrame:
    """One row per delivered order with lines: customer, courier, rating, timing, speed, size."""
    orders = delivered_orders_with_lines(lines, runner_orders)
    ratings = order_ratings(submissions, runner_orders).select("order_id", "rating")
    return orders.join(ratings, "order_id", "left").select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        F.col("pickup_ts").alias("pickup_time"),
        clock_minutes_between("order_time", "pickup_ts").alias("wait_min"),
        "duration_min",
        speed_km_per_hour().alias("speed_km_per_hour"),
        F.col("lines").alias("pizza_count"),
    )


def runner_scorecard(runners: DataFrame, runner_orders: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per courier (registered or seen on a trip): assignments, deliveries, success share,
    km, mean speed, mean rating and pay at 0.30 per km.

    Trips without a distance or duration above 0 have no speed.
    """
    trips = clean_trips(runner_orders)
    delivered = F.col("delivered")
    speed = F.when(
        delivered & (F.col("duration_min") > 0) & (F.col("distance_km") > 0),
        F.col("distance_km") * F.lit(60) / F.col("duration_min"),
    )
    per_runner = trips.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("distance_km"))).cast("decimal(34,12)").alias("_km"),
        F.avg(speed).alias("_speed"),
    )
    ratings = (
        order_ratings(submissions, runner_orders)
        .groupBy("runner_id")
        .agg(round_ratio(F.sum("rating"), F.count("rating"), 2).alias("avg_rating"))
    )
    registered = runners.select("runner_id", "registration_date")
    return (
        registered.join(per_runner, "runner_id", "full")
        .join(ratings, "runner_id", "left")
        .select(
            "runner_id",
            "registration_date",
            F.coalesce(F.col("assigned_orders"), F.lit(0)).cast("bigint").alias("assigned_orders"),
            F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
            round_ratio(F.col("delivered_orders") * 100, F.col("assigned_orders"), 0).alias("success_pct"),
            F.round(F.col("_km"), 2).cast("double").alias("total_km"),
            F.round(F.col("_speed"), 2).cast("double").alias("avg_speed"),
            "avg_rating",
            F.round(F.col("_km") * F.lit(PAY_PER_KM).cast("decimal(3,2)"), 2).cast("double").alias("pay"),
        )
    )


# Jobs

def weekly_signups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_signups(Tables(spark, base_dir).runners)


def weekly_signups_anchored_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_signups_anchored(Tables(spark, base_dir).runners)


def pickup_wait_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_wait(t.customer_orders, t.runner_orders)


def pickup_wait_per_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_wait(t.customer_orders, t.runner_orders, grain="order")


def pickup_wait_elapsed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_wait(t.customer_orders, t.runner_orders, minutes="elapsed")


def prep_time_by_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return prep_time_by_size(t.customer_orders, t.runner_orders)


def customer_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_distance(t.customer_orders, t.runner_orders)


def customer_distance_per_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_distance(t.customer_orders, t.runner_orders, grain="order")


def duration_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_spread(Tables(spark, base_dir).runner_orders)


def delivery_speed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_speed(Tables(spark, base_dir).runner_orders)


def success_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return success_rate(Tables(spark, base_dir).runner_orders)


def delivery_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery_report(t.customer_orders, t.runner_orders, t.rating_submissions)


def runner_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return runner_scorecard(t.runners, t.runner_orders, t.rating_submissions)


def trips_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned trips table and return it as stored."""
    path = output_dir(spark, "trips_clean", base_dir)
    replace_table(trips_cleaned(Tables(spark, base_dir).runner_orders), path)
    return read_stored(spark, path)


def trips_unparsed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the quarantined trips and return them as stored."""
    path = output_dir(spark, "trips_unparsed", base_dir)
    replace_table(trips_unparsed(Tables(spark, base_dir).runner_orders), path)
    return read_stored(spark, path)
