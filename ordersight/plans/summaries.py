"""Summaries for managers: waiting times, customer scores, the sales cube and a check of re-sent lines.

Orders and lines are counted per distinct value before anything is ranked, so windows run
over values such as minutes and never over orders or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions import clock_minutes_between
from ordersight.operators.cleaning import LINE_COLUMNS, lines_of_delivered
from ordersight.operators.dealing import dealt_by
from ordersight.operators.history import so_far
from ordersight.plans.delivery import delivered_orders_with_lines
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

# Column of the service levels -> the share of deliveries, in percent, that arrive within it.
SERVICE_LEVELS = {"median_min": 50, "p90_min": 90, "p99_min": 99}
SCORES = 5
# Money is ranked in pieces of this size, whose counts are carried over.
SPEND_PIECE = 1000
# Properties of a line that the sales cube keeps or totals.
CUBE = {"order_month": "date", "weekday_number": "int", "pizza_id": "bigint"}
# The month that the till has sent again.
RESENT_FROM, RESENT_TO = "2021-06-01", "2021-07-01"


def delivery_service_levels(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Minutes from order to door that half, 90 % and 99 % of deliveries don't exceed, by month and hour of the order."""
    orders = delivered_orders_with_lines(lines, runner_orders).where("pickup_ts is not null and duration_min > 0")
    group = ["order_month", "hour_of_day"]
    minutes = orders.groupBy(
        F.to_date(F.trunc("order_time", "month")).alias("order_month"), F.hour("order_time").alias("hour_of_day"),
        (clock_minutes_between("order_time", "pickup_ts") + F.col("duration_min")).alias("minutes"),
    ).agg(F.count(F.lit(1)).alias("orders"))
    whole = Window.partitionBy(*group)
    counted = minutes.select("*", F.sum("orders").over(whole).alias("all"), F.sum("orders").over(whole.orderBy("minutes")).alias("within"))
    return counted.groupBy(*group).agg(
        F.sum("orders").alias("deliveries"),
        *[F.min(F.when(F.col("within") * 100 >= F.col("all") * share, F.col("minutes"))).alias(name) for name, share in SERVICE_LEVELS.items()])


def scores(values: DataFrame, value: str, piece, levels: int = SCORES) -> DataFrame:
    """``(value, score)`` from 1 to ``levels``: one more than the share of rows with a lower value, times ``levels``, rounded down."""
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    everyone = values.agg(F.count(F.lit(1))).scalar()
    ranked = so_far(counts, [], value, piece, totals={"lower": "rows"}).withColumn("everyone", everyone)
    return ranked.select(value, F.expr(f"int(1 + lower * {levels} div everyone)").alias("score"))


def customer_rfm_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every customer with its last visit, visits and spend, each scored from 1 (lowest) to 5 among all customers.

    Equal values get equal scores.
    """
    spent = F.sum(F.col("price") * F.col("bought"))
    customers = (
        purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("bought"))
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date").agg(spent.alias("spend"))
        .groupBy("customer_id").agg(F.max("order_date").alias("last_visit"), F.count("order_date").alias("visits"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))
    )
    result = customers
    for value, name, piece in (("last_visit", "recency_score", F.trunc("last_visit", "month")), ("visits", "frequency_score", F.floor(F.col("visits") / SPEND_PIECE)),
                               ("spend", "spend_score", F.floor(F.col("spend") / SPEND_PIECE))):
        result = result.join(scores(customers, value, piece).withColumnRenamed("score", name), value)
    return result.select("customer_id", "last_visit", "visits", "spend", "recency_score", "frequency_score", "spend_score")


def _cube_cells() -> list[F.Column]:
    """The eight cells that a line counts in: each way to keep or total its :data:`CUBE` properties.

    ``totalled`` has a bit per totalled property, which tells a total from a NULL of the lines.
    """
    return [
        F.struct(F.lit(totalled).alias("totalled"), *[
            (F.lit(None).cast(kind) if totalled >> i & 1 else F.col(name)).alias(name) for i, (name, kind) in enumerate(CUBE.items())])
        for totalled in range(2 ** len(CUBE))]


def _distinct_in_cells(lines: DataFrame, column: str) -> DataFrame:
    """``(cell, <column>)``: how many distinct values of ``column`` each cell of the cube has.

    A value's lines fold to the sets of cells that it occurs in, which the calendar and the menu bound.
    """
    sets = lines.where(F.col(column).isNotNull()).groupBy(column).agg(
        *[F.collect_set(cell).alias(f"cells_{i}") for i, cell in enumerate(_cube_cells())])
    return sets.select(F.explode(F.concat(*sets.columns[1:])).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(column))


def sales_cube(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered pizzas, orders, customers and sales by month, weekday and pizza, with every subtotal.

    A totalled column is NULL; ``all_pizzas`` tells a total over pizzas from lines without a
    ``pizza_id``. Lines are counted per month, weekday and pizza before they are copied to the subtotals.
    """
    delivered = lines_of_delivered(lines, dealt_by(runner_orders, "order_id")).select(
        "order_id", "customer_id", F.to_date(F.trunc("order_time", "month")).alias("order_month"), F.dayofweek("order_time").alias("weekday_number"), "pizza_id")
    sold = (
        delivered.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("pizzas")).join(prices, "pizza_id", "left")
        .select(F.explode(F.array(*_cube_cells())).alias("cell"), "pizzas", (F.col("price") * F.col("pizzas")).alias("sales"))
        .groupBy("cell").agg(F.sum("pizzas").alias("pizzas"), F.sum("sales").alias("sales"))
    )
    parts = sold.unionByName(_distinct_in_cells(delivered, "order_id"), allowMissingColumns=True).unionByName(
        _distinct_in_cells(delivered, "customer_id"), allowMissingColumns=True)
    none = F.lit(0).cast("bigint")
    return parts.groupBy("cell").agg(
        F.max("pizzas").alias("pizzas"), F.coalesce(F.max("order_id"), none).alias("orders"), F.coalesce(F.max("customer_id"), none).alias("customers"),
        F.coalesce(F.max("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
    ).select(*[f"cell.{name}" for name in CUBE], (F.col("cell.totalled") >= 4).alias("all_pizzas"), "pizzas", "orders", "customers", "sales")


def order_lines_reconcile(stored: DataFrame, resent: DataFrame) -> DataFrame:
    """Distinct lines that ``stored`` and ``resent`` hold a different number of times, with both numbers.

    A difference of bags: NULL equals NULL, and text is compared as it is.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = stored.select(*LINE_COLUMNS, one.alias("s"), none.alias("r")).unionByName(resent.select(*LINE_COLUMNS, none.alias("s"), one.alias("r")))
    return both.groupBy(*LINE_COLUMNS).agg(F.sum("s").alias("stored_lines"), F.sum("r").alias("resent_lines")).where("stored_lines <> resent_lines")


# Jobs

def delivery_service_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery_service_levels(t.customer_orders, t.runner_orders)


def customer_rfm_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_rfm_scores(t.purchases, t.menu)


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cube, replacing an earlier one, and return it as stored."""
    t = Tables(spark, base_dir)
    path = output_dir(spark, "sales_cube", base_dir)
    replace_table(sales_cube(t.customer_orders, t.runner_orders, t.pizza_prices), path)
    return read_stored(spark, path)


def order_lines_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the month that the till sent again with the stored lines of that month."""
    t = Tables(spark, base_dir)
    at = lambda day: F.lit(day).cast("timestamp_ntz")
    month = t.customer_orders.where((F.col("order_time") >= at(RESENT_FROM)) & (F.col("order_time") < at(RESENT_TO)))
    return order_lines_reconcile(month, t.customer_orders_resent)
