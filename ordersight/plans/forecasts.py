"""Forecasts for the kitchens: how much of each topping the coming week will take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.cleaning import lines_of_delivered
from ordersight.operators.ingredients import explode_items, with_line_items
from ordersight.operators.lookups import dictionary
from ordersight.sources.tables import Tables

# Full weeks that are reported, and the numbers of past weeks whose mean may serve as forecast.
REPORTED_WEEKS = 26
SPANS = (1, 2, 4, 8, 13, 26, 52)


def weekly_topping_use(lines: DataFrame, runner_orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """``(week_start, topping_id, used)`` over delivered pizzas, by the Monday-to-Sunday week of the order.

    Equal lines of a week are counted first, so each distinct text is worked out once a week.
    """
    delivered = lines_of_delivered(lines.where("pizza_id is not null and order_time is not null"), runner_orders)
    texts = delivered.groupBy(F.to_date(F.trunc("order_time", "week")).alias("week_start"), "pizza_id", "exclusions", "extras").agg(
        F.count(F.lit(1)).alias("copies"))
    items = explode_items(with_line_items(texts, recipes, dictionary(toppings, "topping_id", "topping_name")), ["week_start", "copies"])
    return items.groupBy("week_start", F.col("_item.topping_id").alias("topping_id")).agg(
        F.sum(F.col("_item.quantity") * F.col("copies")).cast("long").alias("used"))


def topping_demand_forecast(lines: DataFrame, runner_orders: DataFrame, recipes: DataFrame, toppings: DataFrame,
                            weeks: int = REPORTED_WEEKS, spans: Sequence[int] = SPANS) -> DataFrame:
    """Forecast and actual use of every topping for the last full weeks and the week after them.

    A forecast is a topping's mean use over the last few weeks. How many weeks is learned anew for
    each week: the number from ``spans`` whose forecasts were off the least, over all toppings, in all
    weeks before. A week thus never sees its own use or later ones. Without earlier weeks the forecast
    is 0. ``actual`` is NULL for the week after the last full one, and no orders give no rows.
    """
    days = lines.agg(F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    coming = F.trunc(F.date_add(F.to_date("last"), 1), "week")
    calendar = days.select(F.sequence(
        F.least(F.trunc("first", "week"), F.date_sub(coming, 7 * weeks)), coming, F.expr("interval 7 days")).alias("weeks")).scalar()
    # Everything from here on has a row per topping and week, however many orders there are.
    series = toppings.where("topping_id is not null").select("topping_id", "topping_name", F.explode(calendar).alias("week_start")).join(
        weekly_topping_use(lines, runner_orders, recipes, toppings), ["topping_id", "week_start"], "left")
    newest = F.max("week_start").over(Window.partitionBy("topping_id"))
    series = series.withColumn("actual", F.when(F.col("week_start") < newest, F.coalesce("used", F.lit(0).cast("long"))))
    past = Window.partitionBy("topping_id").orderBy("week_start")
    series = series.select("*", *[F.avg("actual").over(past.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in spans])

    before = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    missed = series.groupBy("week_start").agg(*[F.sum(F.abs(F.col("actual") - F.col(f"mean_{n}"))).alias(f"missed_{n}") for n in spans])
    missed = missed.select("week_start", *[F.round(F.coalesce(F.sum(f"missed_{n}").over(before), F.lit(0.0)), 6).alias(f"missed_{n}") for n in spans])
    best = F.least(*[F.struct(F.col(f"missed_{n}").alias("missed"), F.lit(n).alias("span"), F.col(f"mean_{n}").alias("mean")) for n in spans])
    first_reported = F.date_sub(F.max("week_start").over(Window.partitionBy("topping_id")), 7 * weeks)
    return series.join(missed, "week_start").withColumn("from", first_reported).where(F.col("week_start") >= F.col("from")).select(
        "week_start", "topping_id", "topping_name", F.coalesce(best["mean"], F.lit(0.0)).alias("forecast"), "actual")


# Jobs

def topping_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return topping_demand_forecast(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)
