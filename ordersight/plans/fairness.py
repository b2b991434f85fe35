"""Fair courier ratings: how well couriers deliver, apart from how strictly their customers rate.

A rating is taken as the overall mean plus the courier's quality plus the customer's leniency.
The values that fit all ratings best, with a penalty on large ones, solve a system of linear
equations with a row per courier and customer. Customers are eliminated from it, and the rest
is solved by conjugate gradients: each step is two joins and two sums over the pairs of courier and
customer, so neither the equations nor the ratings ever have to fit in one place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.dealing import dealt_by
from ordersight.plans.ratings import order_ratings
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

# Weight of the squared qualities and leniencies: like so many ratings that equal the mean.
PENALTY = 5.0
# About how far a fair rating may be from the exact solution, and the steps after which solving has failed.
TOLERANCE, MOST_STEPS = 1e-9, 1000


def rated_pairs(lines: DataFrame, runner_orders: DataFrame, submissions: DataFrame) -> DataFrame:
    """``(runner_id, customer_id, orders, points)`` over all rated orders; ``points`` sums their ratings.

    An order's customer is the smallest on its lines. Orders without a courier or customer are left out.
    """
    customers = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    return order_ratings(submissions, dealt_by(runner_orders, "order_id")).join(customers, "order_id").where(
        "runner_id is not null and customer_id is not null").groupBy("runner_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rating").alias("points"))


def _through_customers(pairs: DataFrame, couriers: DataFrame, column: str) -> DataFrame:
    """``(runner_id, back)``: what a value per courier adds to others who serve the same customers."""
    customers = pairs.join(couriers.select("runner_id", column), "runner_id").groupBy("customer_id").agg(
        F.sum(F.col("orders") * F.col(column)).alias("met"))
    return pairs.join(customers, "customer_id").groupBy("runner_id").agg(F.sum(F.col("share") * F.col("met")).alias("back"))


def fair_courier_ratings(pairs: DataFrame, work_dir: str, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(runner_id, rated_orders, mean_rating, fair_rating)`` for each courier of ``pairs``.

    ``fair_rating`` is the mean rating of all orders plus the courier's quality. Steps are stored
    below ``work_dir``, which also cuts their lineage.
    """
    spark = pairs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(work_dir, name)
        replace_table(df, path)
        return read_stored(spark, path)

    counted = stored(pairs, "counted")
    mean = counted.agg(F.sum("points") / F.sum("orders")).first()[0] or 0.0
    over = F.col("points") - mean * F.col("orders")
    customers = counted.groupBy("customer_id").agg(
        (F.sum("orders") + penalty).alias("weight"), F.sum(over).alias("customer_over"))
    pairs = stored(counted.join(customers, "customer_id").select(
        "runner_id", "customer_id", "orders", "points", (F.col("orders") / F.col("weight")).alias("share"), "customer_over"), "pairs")

    # ``left`` is what the equations still miss; ``way`` is the direction of the next step.
    state = stored(pairs.groupBy("runner_id").agg(
        F.sum("orders").alias("rated_orders"), F.sum("points").alias("points"), (F.sum("orders") + penalty).alias("weight"),
        F.lit(0.0).alias("quality"), F.sum(over - F.col("share") * F.col("customer_over")).alias("left"),
    ).withColumn("way", F.col("left") / F.col("weight")), "step-0")
    missing = state.agg(F.sum(F.col("left") * F.col("left") / F.col("weight"))).first()[0] or 0.0
    step = 0
    while missing > penalty * tolerance**2:
        step += 1
        if step > MOST_STEPS:
            raise ArithmeticError(f"No solution within {tolerance} after {MOST_STEPS} steps")
        change = F.col("weight") * F.col("way") - F.col("back")
        moved = stored(state.join(_through_customers(pairs, state, "way"), "runner_id").withColumn("change", change).drop("back"), f"change-{step}")
        length = missing / moved.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        state = moved.withColumns({"quality": F.col("quality") + length * F.col("way"), "left": F.col("left") - length * F.col("change")}).drop("change")
        before, missing = missing, state.agg(F.sum(F.col("left") * F.col("left") / F.col("weight"))).first()[0]
        state = state.withColumn("way", F.col("left") / F.col("weight") + missing / before * F.col("way"))
    return state.select("runner_id", "rated_orders", (F.col("points") / F.col("rated_orders")).alias("mean_rating"),
                        (F.col("quality") + mean).alias("fair_rating"))


# Jobs

def fair_courier_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fair_courier_ratings(rated_pairs(t.customer_orders, t.runner_orders, t.rating_submissions),
                                output_dir(spark, "fair_courier_ratings", base_dir))
