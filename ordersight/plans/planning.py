"""Planning reports: returning customers, set meals, courier shifts, broken references, and
the stored order ledger and order sketches that other reports read.

Scale notes: every report folds its rows before it pairs, explodes or windows them. What is
kept per customer or per visit is bounded by the calendar or the menu; running totals over
time are carried per day, so that no window spans the whole history of trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.cleaning import clean_trips
from ordersight.operators.dealing import dealt_by
from ordersight.plans.pricing import PAY_PER_KM
from ordersight.plans.trends import daily_order_sketches
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

# Column of a raw table -> the tables that should hold each of its ids.
REFERENCES = {
    ("customer_orders", "order_id"): ("runner_orders",),
    ("runner_orders", "order_id"): ("customer_orders",),
    ("rating_submissions", "order_id"): ("customer_orders",),
    ("runner_orders", "runner_id"): ("runners",),
    ("customer_orders", "pizza_id"): ("pizza_names", "pizza_recipes", "pizza_prices"),
    ("purchases", "product_id"): ("menu",),
}


def customer_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Share of each month's new customers that buys again in later months.

    A customer belongs to the month of its first purchase and keeps at most one entry for
    each month in which it bought anything.
    """
    months = purchases.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", since.cast("int").alias("months_since"), size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def products_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu products with their common visits and lift (1 means no link).

    A visit is a customer's day with a menu product. Visits with equal baskets are counted
    together before the pairs of a basket are formed.
    """
    baskets = (
        purchases.join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("visits"))
    )
    # A product paired with itself gives the product's own visits.
    pairs = (
        baskets.select("basket", "visits", F.explode("basket").alias("product_id_a"))
        .select("visits", "product_id_a", F.explode(F.filter("basket", lambda p: p >= F.col("product_id_a"))).alias("product_id_b"))
        .groupBy("product_id_a", "product_id_b").agg(F.sum("visits").alias("visits_together"))
    )
    own = F.when(F.col("product_id_a") == F.col("product_id_b"), F.col("visits_together"))
    counted = pairs.select(
        "*", F.max(own).over(Window.partitionBy("product_id_a")).alias("visits_a"),
        F.max(own).over(Window.partitionBy("product_id_b")).alias("visits_b"),
    ).where("product_id_a < product_id_b")
    visits = baskets.agg(F.sum("visits").alias("all_visits")).scalar()
    lift = F.col("visits_together").cast("double") * visits / (F.col("visits_a").cast("double") * F.col("visits_b"))
    name = lambda side: menu.select(F.col("product_id").alias(f"product_id_{side}"), F.col("product_name").alias(f"product_{side}"))
    return counted.join(name("a"), "product_id_a").join(name("b"), "product_id_b").select(
        "product_id_a", "product_id_b", "product_a", "product_b", "visits_together", lift.alias("lift"))


def courier_staffing_profile(runner_orders: DataFrame) -> DataFrame:
    """Pickups and the most trips under way at once, per weekday and hour of pickup.

    A trip is under way from its pickup until just before its duration has passed. Each day
    starts from the trips that earlier days left open, so days are counted side by side.
    """
    trips = clean_trips(runner_orders).where("pickup_ts is not null and duration_min > 0")
    end = F.col("pickup_ts") + F.make_dt_interval(mins=F.col("duration_min"))
    moment = lambda at, pickups, change: F.struct(at.alias("at"), F.lit(pickups).alias("pickups"), F.lit(change).alias("change"))
    moments = (
        trips.select(F.explode(F.array(moment(F.col("pickup_ts"), 1, 1), moment(end, 0, -1))).alias("m")).select("m.*")
        .groupBy("at").agg(F.sum("pickups").alias("pickups"), F.sum("change").alias("change"))
        .withColumn("day", F.to_date("at"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.sum("change").alias("day_change")).select(
        "day", F.coalesce(F.sum("day_change").over(earlier), F.lit(0)).alias("open_trips"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    loads = moments.withColumn("so_far", so_far).where("pickups > 0").join(days, "day").withColumn(
        "trips", F.col("open_trips") + F.col("so_far"))
    return loads.groupBy(
        F.dayofweek("day").alias("weekday_number"), F.dayname("day").alias("day_of_week"), F.hour("at").alias("hour_of_day")
    ).agg(
        F.sum("pickups").alias("pickups"), F.min(F.struct((-F.col("trips")).alias("rank"), "at", "trips")).alias("peak")
    ).select("weekday_number", "day_of_week", "hour_of_day", "pickups", F.col("peak.trips").alias("peak_trips"), F.col("peak.at").alias("peak_time"))


def orphan_references(tables: Tables) -> DataFrame:
    """Ids of :data:`REFERENCES` that a table referred to lacks, with the rows that name them; NULL is no id."""
    found = []
    for (source, column), targets in REFERENCES.items():
        ids = tables.get(source).where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        for target in targets:
            held = tables.get(target).select(column)
            # Only order ids are as many as the rows.
            held = dealt_by(held, column) if column == "order_id" else held
            found.append(ids.join(held, column, "left_anti").select(
                F.lit(f"{source}.{column}").alias("source"), F.lit(target).alias("target"),
                F.col(column).cast("bigint").alias("missing_id"), "occurrences"))
    return reduce(DataFrame.unionByName, found)


def order_ledger(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Every order with its outcome, size, sales, courier pay and margin.

    Orders come from the lines and from the trips; rows without an order id are left out.
    Lines fold to one row per order before they meet the trips, so a trip is paid once.
    """
    money = lambda amount: F.coalesce(amount, F.lit(0)).cast("decimal(22,2)")
    orders = lines.where("order_id is not null").join(prices, "pizza_id", "left").groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizzas"), F.sum("price").alias("price"))
    trips = clean_trips(runner_orders.where("order_id is not null")).select("order_id", "runner_id", "delivered", "distance_km")
    outcome = F.when(F.col("delivered"), "delivered").when(F.col("delivered").isNotNull(), "cancelled").otherwise("no trip")
    pay = F.round(F.col("distance_km") * F.lit(PAY_PER_KM).cast("decimal(4,2)"), 2)
    return orders.join(trips, "order_id", "full").select(
        "order_id", "customer_id", "order_time", "runner_id", outcome.alias("outcome"),
        F.coalesce("pizzas", F.lit(0)).cast("bigint").alias("pizzas"),
        money(F.when(F.col("delivered"), F.col("price"))).alias("sales"),
        money(F.when(F.col("delivered"), pay)).alias("courier_pay"),
    ).withColumn("margin", (F.col("sales") - F.col("courier_pay")).cast("decimal(23,2)"))


def week_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct orders of each stored day, and of the seven days that end with it, from sketches alone."""
    covered = F.explode(F.sequence("order_date", F.date_add("order_date", 6))).alias("week_end")
    weeks = sketches.select(covered, "order_sketch").groupBy("week_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).cast("double").alias("week_orders"))
    return sketches.join(weeks, F.col("order_date") == F.col("week_end")).select(
        "order_date", F.hll_sketch_estimate("order_sketch").cast("double").alias("day_orders"), "week_orders")


# Jobs

def customer_retention_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention_cohorts(Tables(spark, base_dir).purchases)


def products_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products_bought_together(t.purchases, t.menu)


def courier_staffing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_staffing_profile(Tables(spark, base_dir).runner_orders)


def orphan_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_references(Tables(spark, base_dir))


def order_ledger_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger, replacing an earlier one, and return the stored rows."""
    t = Tables(spark, base_dir)
    path = output_dir(spark, "order_ledger_build", base_dir)
    replace_table(order_ledger(t.customer_orders, t.runner_orders, t.pizza_prices), path)
    return read_stored(spark, path)


def daily_order_sketches_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one sketch per order date, replacing earlier ones, and estimate from the stored sketches."""
    path = output_dir(spark, "daily_order_sketches_store", base_dir)
    replace_table(daily_order_sketches(Tables(spark, base_dir).customer_orders.where("order_time is not null")), path)
    return week_estimates(read_stored(spark, path))
