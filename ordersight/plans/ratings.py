"""Courier ratings from customer submissions.

Submissions arrive in any order; later ones are edits. A submission is valid when its
rating is an integer from 1 to 5. The current rating of an order is its latest valid
submission by ``rated_at``, the highest rating among equally late ones. Taking the
maximum of ``(rated_at, rating)`` is commutative and idempotent, so partial
aggregation folds repeats before the shuffle and arrival order never matters.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import holds_value
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

RATING_RANGE = (1, 5)
SAMPLE_RATING_LEVELS = 5


def is_valid_rating(rating) -> F.Column:
    c = F.col(rating) if isinstance(rating, str) else rating
    return c.isNotNull() & c.between(*RATING_RANGE)


def delivered_runner(runner_orders: DataFrame) -> DataFrame:
    """``order_id`` and ``runner_id`` of each delivered order, one row per order."""
    return (
        runner_orders.where(holds_value("pickup_time"))
        .select("order_id", "runner_id")
        .dropDuplicates(["order_id"])
    )


def latest_valid(submissions: DataFrame) -> DataFrame:
    """Per order id: ``rating`` and ``rated_at`` of its latest valid submission."""
    best = (
        submissions.where(is_valid_rating("rating"))
        .groupBy("order_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    )
    return best.select("order_id", F.col("_best.rating").alias("rating"), F.col("_best.rated_at").alias("rated_at"))


def order_ratings(submissions: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One rating per delivered order that has a valid submission, with its courier."""
    return latest_valid(submissions).join(delivered_runner(runner_orders), "order_id").select(
        "order_id", "runner_id", "rating", "rated_at"
    )


def order_ratings_sample(runner_orders: DataFrame, levels: int = SAMPLE_RATING_LEVELS) -> DataFrame:
    """Stand-in ratings for every delivered order: ``order_id mod levels + 1``.

    For trying the rating reports before any submission exists.
    """
    return delivered_runner(runner_orders).select(
        "order_id", "runner_id", (F.pmod(F.col("order_id"), F.lit(levels)) + 1).cast("int").alias("rating")
    )


def check_submissions(submissions: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Every submission with ``outcome``: 'accepted', 'bad_rating' or 'not_delivered'.

    The rating is checked first; a valid rating for an unknown or undelivered order is
    'not_delivered'.
    """
    delivered = runner_orders.where(holds_value("pickup_time")).select("order_id").distinct()
    flagged = submissions.join(delivered.withColumn("_delivered", F.lit(True)), "order_id", "left")
    outcome = (
        F.when(~is_valid_rating("rating"), F.lit("bad_rating"))
        .when(F.col("_delivered").isNull(), F.lit("not_delivered"))
        .otherwise(F.lit("accepted"))
    )
    return flagged.select("order_id", "rating", "rated_at", outcome.alias("outcome"))


def validate_submissions(submissions: DataFrame, runner_orders: DataFrame, out_dir: str) -> DataFrame:
    """Store accepted submissions (distinct) and a quarantine of the rest with a reason.

    Returns the stored accepted rows. The quarantine keeps every invalid row, repeats
    included, under ``<out_dir>/quarantine`` with column ``reason``.
    """
    spark = submissions.sparkSession
    checked = check_submissions(submissions, runner_orders)
    accepted_path = posixpath.join(out_dir, "accepted")
    quarantine_path = posixpath.join(out_dir, "quarantine")
    replace_table(
        checked.where(F.col("outcome") == "accepted").select("order_id", "rating", "rated_at").distinct(),
        accepted_path,
    )
    replace_table(
        checked.where(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason"),
        quarantine_path,
    )
    return read_stored(spark, accepted_path)


# Jobs

def order_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return order_ratings(t.rating_submissions, t.runner_orders)


def order_ratings_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_ratings_sample(Tables(spark, base_dir).runner_orders)


def rating_submissions_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = output_dir(spark, "rating_submissions_validate", base_dir)
    return validate_submissions(t.rating_submissions, t.runner_orders, out)
