"""Order-volume analyses over order lines, courier trips and pizza lookups.

A line is one pizza ordered; lines have no key and identical lines are separate
pizzas. An order is delivered when one of its trip rows carries a pickup time.

Scale notes: "delivered" is applied with a semi join against the trip rows, which
keeps each line once however many trip copies match and needs no deduplication.
Counts group first by small keys (pizza, hour, weekday) with partial aggregation, and
the pizza lookups are joined after the counts, on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import holds_value
from ordersight.operators.cleaning import delivered_order_ids, lines_of_delivered
from ordersight.operators.periods import count_by_period
from ordersight.operators.ranking import keep_max
from ordersight.sources.tables import Tables

# log2 of the HLL sketch's bucket count: 2**16 buckets give a relative standard error
# near 0.4%, so a 2% error bound is about five standard errors away.
SKETCH_LG_K = 16


def items_ordered(lines: DataFrame) -> DataFrame:
    """Pizzas ordered: lines with a pizza id, cancelled or not. One row, 0 when empty."""
    return lines.agg(F.count("pizza_id").alias("total_pizza_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct order ids. One row, 0 when empty."""
    return lines.agg(F.count_distinct("order_id").alias("total_unique_orders"))


def unique_orders_approx(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct order ids.

    One pass; every task builds a fixed-size sketch (a few tens of KB) and only the
    sketches are merged, however many rows or repeated ids there are. Sketches from
    ``hll_sketch_agg`` can also be stored per day and merged later with
    ``hll_union_agg`` for any date range.
    """
    return lines.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)), F.lit(0))
        .cast("bigint")
        .alias("total_unique_orders")
    )


def deliveries_per_runner(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier; couriers without one are absent."""
    return (
        runner_orders.where(holds_value("pickup_time"))
        .select("runner_id", "order_id")
        .distinct()
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_orders"))
    )


def _named_counts(counts: DataFrame, names: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Attach pizza names to counts per pizza id, then re-add counts per name."""
    return (
        counts.join(names, "pizza_id", "left")
        .groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias(value))
    )


def delivered_per_product(lines: DataFrame, runner_orders: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name; unnamed pizzas count under a NULL name."""
    counts = (
        lines_of_delivered(lines.where(F.col("pizza_id").isNotNull()), runner_orders)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    return _named_counts(counts, names, ["pizza_name"], "delivered")


def customer_product_mix(lines: DataFrame, runner_orders: DataFrame, names: DataFrame,
                         delivered_only: bool = True) -> DataFrame:
    """Pizzas per customer and pizza name, delivered orders only unless told otherwise."""
    lines = lines.where(F.col("pizza_id").isNotNull())
    if delivered_only:
        lines = lines_of_delivered(lines, runner_orders)
    counts = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("ordered"))
    return _named_counts(counts, names, ["customer_id", "pizza_name"], "ordered")


def largest_deliveries(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with the most lines, ties kept."""
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("delivered"))
    return keep_max(lines_of_delivered(sizes, runner_orders), "delivered")


def change_counts(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines per customer with and without any exclusion or extra text."""
    changed = holds_value("exclusions") | holds_value("extras")
    return (
        lines_of_delivered(lines, runner_orders)
        .groupBy("customer_id")
        .agg(
            F.count_if(changed).alias("changes"),
            F.count_if(~changed).alias("no_changes"),
        )
    )


def fully_customised(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras. One row, 0 when none."""
    both = lines.where(F.col("pizza_id").isNotNull() & holds_value("exclusions") & holds_value("extras"))
    return lines_of_delivered(both, runner_orders).agg(
        F.count(F.lit(1)).alias("delivered_with_exclusions_and_extras")
    )


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of day (0-23), cancelled orders included."""
    return count_by_period(lines, F.hour("order_time"), "hour_of_day", alias="volume_ordered_pizza")


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines per weekday, named Mon to Sun."""
    return count_by_period(lines, F.dayname(F.to_date("order_time")), "day_of_week", alias="volume_ordered_pizza")


def weekday_order_volume(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday, named Mon to Sun."""
    return count_by_period(
        lines, F.dayname(F.to_date("order_time")), "day_of_week", value="order_id", distinct=True,
        alias="volume_orders",
    )


def daily_order_kpis(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Per order date: orders, pizzas, delivered orders and delivered revenue.

    Lines fold to one row per (order, date) first (its pizzas and priced total), so the
    join with the delivered flag and the per-day aggregate both work on orders, not
    lines, and the distinct order counts become plain counts of those rows.
    """
    orders = (
        lines.join(prices, "pizza_id", "left")
        .groupBy("order_id", F.to_date("order_time").alias("order_date"))
        .agg(F.count("pizza_id").alias("pizzas"), F.sum("price").alias("revenue"))
    )
    delivered = delivered_order_ids(runner_orders).distinct().withColumn("delivered", F.lit(True))
    flagged = orders.join(delivered, "order_id", "left")
    is_delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.sum(F.when(is_delivered, F.col("revenue"))).cast("decimal(22,2)").alias("delivered_revenue"),
    )


def pizza_sales_summary(lines: DataFrame, runner_orders: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Per pizza id: lines ordered, lines delivered and delivered revenue at list price."""
    delivered = delivered_order_ids(runner_orders).distinct().withColumn("delivered", F.lit(True))
    counts = (
        lines.where(F.col("pizza_id").isNotNull())
        .join(delivered, "order_id", "left")
        .groupBy("pizza_id")
        .agg(
            F.count(F.lit(1)).alias("lines_ordered"),
            F.count_if(F.coalesce(F.col("delivered"), F.lit(False))).alias("lines_delivered"),
        )
    )
    return (
        counts.join(names, "pizza_id", "left")
        .join(prices, "pizza_id", "left")
        .select(
            "pizza_id",
            "pizza_name",
            "lines_ordered",
            "lines_delivered",
            (F.col("lines_delivered") * F.col("price")).cast("decimal(22,2)").alias("delivered_revenue"),
        )
    )


# Jobs

def items_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_ordered(Tables(spark, base_dir).customer_orders)


def unique_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_orders(Tables(spark, base_dir).customer_orders)


def unique_orders_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_orders_approx(Tables(spark, base_dir).customer_orders)


def deliveries_per_runner_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliveries_per_runner(Tables(spark, base_dir).runner_orders)


def delivered_per_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivered_per_product(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_product_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_product_mix(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_product_mix_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_product_mix(t.customer_orders, t.runner_orders, t.pizza_names, delivered_only=False)


def largest_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return largest_deliveries(t.customer_orders, t.runner_orders)


def change_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return change_counts(t.customer_orders, t.runner_orders)


def fully_customised_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fully_customised(t.customer_orders, t.runner_orders)


def hourly_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_volume(Tables(spark, base_dir).customer_orders)


def weekday_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_volume(Tables(spark, base_dir).customer_orders)


def weekday_order_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_order_volume(Tables(spark, base_dir).customer_orders)


def daily_order_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_order_kpis(t.customer_orders, t.runner_orders, t.pizza_prices)


def pizza_sales_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pizza_sales_summary(t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_prices)
