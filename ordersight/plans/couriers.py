"""What couriers had done up to a moment: training rows for their ratings, and their shifts.

Histories are summed up per moment first and then read through
:func:`ordersight.operators.history.so_far`, so a courier who makes a large share of all
trips does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.cleaning import clean_trips, delivered_trips
from ordersight.operators.history import so_far
from ordersight.plans.ratings import is_valid_rating
from ordersight.sources.tables import Tables

# Idle minutes after which a courier's next pickup starts a new shift.
SHIFT_GAP = 60


def rating_training_rows(runner_orders: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each rated trip with its rating and what was known about its courier at the pickup.

    An as-of join: only trips picked up and ratings given strictly before count. A rating
    given before its order was picked up is not valid; identical submissions count once.
    """
    trips = delivered_trips(runner_orders).where("pickup_ts is not null").select("order_id", "runner_id", "pickup_ts")
    ratings = (
        submissions.where(is_valid_rating("rating")).distinct().join(trips, "order_id").where("rated_at >= pickup_ts")
        .withColumn("rated", F.struct("rated_at", "rating"))
    )
    nothing = F.lit(None).cast("struct<rated_at:timestamp_ntz,rating:int>")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    moments = (
        trips.select("runner_id", F.col("pickup_ts").alias("at"), one.alias("trips"), none.alias("ratings"), none.alias("points"), nothing.alias("rated"))
        .unionByName(ratings.select("runner_id", F.col("rated_at").alias("at"), none.alias("trips"), one.alias("ratings"),
                                    F.col("rating").cast("long").alias("points"), "rated"))
        .groupBy("runner_id", "at").agg(F.sum("trips").alias("trips"), F.sum("ratings").alias("ratings"), F.sum("points").alias("points"), F.max("rated").alias("rated"))
    )
    known = so_far(moments, ["runner_id"], "at", F.to_date("at"),
                   totals={"trips_before": "trips", "ratings_before": "ratings", "points_before": "points"}, latest={"last_before": "rated"})
    targets = ratings.groupBy("order_id", "runner_id", "pickup_ts").agg(F.max("rated").alias("final"))
    return targets.join(known.where("trips > 0").select(
        "runner_id", F.col("at").alias("pickup_ts"), "trips_before", "ratings_before", "points_before", "last_before"), ["runner_id", "pickup_ts"]).select(
        "order_id", "runner_id", F.col("pickup_ts").alias("pickup_time"), F.col("final.rating").alias("rating"), "trips_before", "ratings_before",
        F.try_divide(F.col("points_before").cast("double"), F.col("ratings_before")).alias("mean_rating_before"), F.col("last_before.rating").alias("last_rating_before"))


def courier_shifts(runner_orders: DataFrame, gap: int = SHIFT_GAP) -> DataFrame:
    """Each courier's shifts with their trips, busy seconds and trips that overlap another.

    A shift ends when ``gap`` minutes pass without a trip under way. A trip is under way from
    its pickup until just before its duration has passed.
    """
    trips = clean_trips(runner_orders).where("pickup_ts is not null and duration_min > 0")
    moments = trips.groupBy("runner_id", F.col("pickup_ts").alias("at")).agg(
        F.count(F.lit(1)).alias("trips"), F.max(F.col("pickup_ts") + F.make_dt_interval(mins=F.col("duration_min"))).alias("until"))
    day = F.to_date("at")
    moments = so_far(moments, ["runner_id"], "at", day, latest={"busy_until": "until"})
    fresh = F.col("busy_until").isNull() | (F.col("at") > F.col("busy_until") + F.make_dt_interval(mins=F.lit(gap)))
    moments = so_far(moments.withColumn("start", F.when(fresh, F.col("at"))), ["runner_id"], "at", day, latest={"shift_start": "start"}, inclusive=True)

    # The courier's next pickup: the next one of the day, else the first of the next day with one.
    days = moments.groupBy("runner_id", day.alias("day")).agg(F.min("at").alias("first")).select(
        "runner_id", "day", F.lead("first").over(Window.partitionBy("runner_id").orderBy("day")).alias("later"))
    following = F.coalesce(F.lead("at").over(Window.partitionBy("runner_id", "day").orderBy("at")), "later")
    moments = moments.withColumn("day", day).join(days, ["runner_id", "day"]).withColumn("next", following)
    overlapping = F.when((F.col("trips") > 1) | (F.col("busy_until") > F.col("at")), F.col("trips")).otherwise(
        F.when(F.col("next") < F.col("until"), 1).otherwise(0))
    seconds = lambda start, end: F.timestamp_diff("SECOND", start, end)
    busy = F.greatest(F.lit(0), seconds(F.greatest("at", "busy_until"), F.col("until")))
    return moments.groupBy("runner_id", "shift_start").agg(
        F.max("until").alias("shift_end"), F.sum("trips").alias("trips"), F.sum(busy).alias("busy_seconds"), F.sum(overlapping).alias("shared_trips"))


# Jobs

def rating_training_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rating_training_rows(t.runner_orders, t.rating_submissions)


def courier_shifts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_shifts(Tables(spark, base_dir).runner_orders)
