"""Pricing analyses: revenue, surcharges for extras, line prices and net profit.

Money stays in decimals end to end, so totals are exact to the cent. Pizza prices
are a fixed-size lookup joined by broadcast. Totals fold delivered lines per pizza
(and per extras text) before pricing, so the priced join sees a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import id_list
from ordersight.functions.text import DISTANCE_TYPE
from ordersight.operators.cleaning import LINE_COLUMNS, delivered_trips, lines_of_delivered
from ordersight.operators.lists import explode_tokens
from ordersight.operators.lookups import dictionary
from ordersight.sources.tables import Tables

EXTRA_FEE = "1.00"
# Surcharge per topping id under the fixed list: id 5 costs 2, ids 1-4 and 6-12 cost 1.
LISTED_FEES = {5: 2, **{i: 1 for i in (1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12)}}
PAY_PER_KM = "0.30"


def _money(value: str, precision: int = 12, scale: int = 2):
    return F.lit(value).cast(f"decimal({precision},{scale})")


def revenue(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered revenue at list prices. One row; NULL when no delivered line is priced."""
    counts = (
        lines_of_delivered(lines.where(F.col("pizza_id").isNotNull()), runner_orders)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.join(prices, "pizza_id").agg(
        F.sum(F.col("price") * F.col("_n")).cast("decimal(22,2)").alias("earnings")
    )


def _extras_charge(ids, extra_fee: str, fee_overrides: dict[int, str] | None):
    """Charge for an array of extra ids: ``extra_fee`` each, or the id's override."""
    if not fee_overrides:
        return F.size(ids).cast("decimal(20,0)") * _money(extra_fee)

    def fee(i):
        charge = _money(extra_fee)
        for topping_id, price in fee_overrides.items():
            charge = F.when(i == F.lit(topping_id), _money(str(price))).otherwise(charge)
        return charge

    return F.aggregate(ids, _money("0", 20), lambda acc, i: (acc + fee(i)).cast("decimal(20,2)"))


def revenue_with_extras(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame,
                        toppings: DataFrame, extra_fee: str = EXTRA_FEE,
                        fee_overrides: dict[int, str] | None = None) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` per known extra topping id.

    ``fee_overrides`` maps topping ids to their own surcharge (e.g. ``{4: "2.00"}``).
    Extras on an unpriced pizza are still charged. One row; NULL only when nothing at
    all is charged.
    """
    known = dictionary(toppings, "topping_id", "topping_name")
    texts = (
        lines_of_delivered(lines, runner_orders)
        .groupBy("pizza_id", "extras")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(prices, "pizza_id", "left")
        .withColumn("_known", known)
    )
    ids = id_list("extras", F.col("_known"))
    totals = texts.agg(
        F.sum(F.col("price") * F.col("_n")).alias("_base"),
        F.coalesce(F.sum(F.size(ids).cast("bigint") * F.col("_n")), F.lit(0)).alias("_extras"),
        F.sum(_extras_charge(ids, extra_fee, fee_overrides) * F.col("_n")).alias("_charge"),
    )
    charged = F.coalesce(F.col("_base"), _money("0")) + F.coalesce(F.col("_charge"), _money("0"))
    return totals.select(
        F.when(F.col("_base").isNull() & (F.col("_extras") == 0), F.lit(None))
        .otherwise(charged)
        .cast("decimal(22,2)")
        .alias("earnings")
    )


def revenue_with_surcharges(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame, toppings: DataFrame,
                            surcharges: DataFrame, extra_fee: str = EXTRA_FEE) -> DataFrame:
    """Delivered revenue plus each extra topping's own surcharge, or ``extra_fee`` where it has none.

    Lines of equal pizza and extras are counted before their extras are spread out. Extras
    on an unpriced pizza are still charged. One row; NULL only when nothing is charged.
    """
    texts = (
        lines_of_delivered(lines, runner_orders).groupBy("pizza_id", "extras").agg(F.count(F.lit(1)).alias("copies"))
    )
    base = texts.join(prices, "pizza_id").agg(F.sum(F.col("price") * F.col("copies")).alias("charge"))
    extras = (
        explode_tokens(texts, "extras", ["copies"])
        .groupBy(F.col("token_id").alias("topping_id")).agg(F.sum("copies").alias("copies"))
        .join(toppings, "topping_id").join(surcharges, "topping_id", "left")
        .agg(F.sum(F.coalesce(F.col("surcharge"), _money(extra_fee)) * F.col("copies")).alias("charge"))
    )
    return base.unionAll(extras).agg(F.sum("charge").cast("decimal(22,2)").alias("earnings"))


def _extra_rows(lines: DataFrame) -> DataFrame:
    return explode_tokens(lines, "extras", list(LINE_COLUMNS), keep_empty=True).withColumnRenamed("token", "value")


def extra_charges_listed(lines: DataFrame, fees: dict[int, int] | None = None) -> DataFrame:
    """One row per extra token of each line with its surcharge under a fixed id price list.

    Tokens that are not ids on the list cost 0. A line without extras gives one row
    with NULL position and value, costing 0.
    """
    fees = LISTED_FEES if fees is None else fees
    cost = F.lit(0)
    for fee in sorted(set(fees.values())):
        ids = [i for i, f in fees.items() if f == fee]
        cost = F.when(F.col("token_id").isin(ids), F.lit(fee)).otherwise(cost)
    return _extra_rows(lines).select(*LINE_COLUMNS, "position", "value", cost.cast("int").alias("additional_cost"))


def extra_charges_any(lines: DataFrame, fee: int = 1, overrides: dict[int, int] | None = None) -> DataFrame:
    """As :func:`extra_charges_listed`, but any non-empty token costs ``fee``.

    ``overrides`` (default: id 5 costs 2) prices particular ids differently; empty
    tokens and the placeholder row cost 0.
    """
    overrides = {5: 2} if overrides is None else overrides
    cost = F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit(0))
    for topping_id, price in overrides.items():
        cost = cost.when(F.col("token_id") == topping_id, F.lit(price))
    cost = cost.otherwise(F.lit(fee))
    return _extra_rows(lines).select(*LINE_COLUMNS, "position", "value", cost.cast("int").alias("additional_cost"))


def line_prices(lines: DataFrame, prices: DataFrame, toppings: DataFrame, extra_fee: str = EXTRA_FEE,
                fee_overrides: dict[int, str] | None = None) -> DataFrame:
    """Per line: base price, ``extra_fee`` per known extra id (or the id's override), and
    their total. ``line_total`` is NULL when the pizza has no price.
    """
    known = dictionary(toppings, "topping_id", "topping_name")
    priced = lines.join(prices, "pizza_id", "left").withColumn("_known", known)
    extras = _extras_charge(id_list("extras", F.col("_known")), extra_fee, fee_overrides).cast("decimal(12,2)")
    return priced.select(
        "order_id",
        "pizza_id",
        F.col("price").alias("base_price"),
        extras.alias("extras_charge"),
        (F.col("price") + extras).cast("decimal(13,2)").alias("line_total"),
    )


def net_profit(lines: DataFrame, runner_orders: DataFrame, prices: DataFrame,
               pay_per_km: str = PAY_PER_KM) -> DataFrame:
    """Delivered revenue minus courier pay per km, distance counted once per order.

    Revenue rows and distance rows are stacked and summed in one global aggregate, so
    the result is a single row without pairing the two totals by a join.
    """
    revenue_rows = (
        lines_of_delivered(lines.where(F.col("pizza_id").isNotNull()), runner_orders)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(prices, "pizza_id")
        .select((F.col("price") * F.col("_n")).alias("_revenue"), F.lit(None).cast(DISTANCE_TYPE).alias("_km"))
    )
    km_rows = delivered_trips(runner_orders).select(
        F.lit(None).cast("decimal(33,2)").alias("_revenue"), F.col("distance_km").alias("_km")
    )
    totals = revenue_rows.unionByName(km_rows).agg(F.sum("_revenue").alias("_revenue"), F.sum("_km").alias("_km"))
    revenue_total = F.col("_revenue").cast("decimal(22,2)")
    pay = F.round(F.col("_km").cast("decimal(34,12)") * _money(pay_per_km, 3, 2), 2).cast("decimal(22,2)")
    return totals.select(
        revenue_total.alias("revenue"),
        pay.alias("runner_pay"),
        (F.coalesce(revenue_total, _money("0", 22)) - F.coalesce(pay, _money("0", 22))).cast("decimal(23,2)").alias("profit"),
    )


# Jobs

def revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue(t.customer_orders, t.runner_orders, t.pizza_prices)


def revenue_with_extras_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_with_extras(t.customer_orders, t.runner_orders, t.pizza_prices, t.pizza_toppings)


def revenue_with_extras_overrides_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_with_surcharges(t.customer_orders, t.runner_orders, t.pizza_prices, t.pizza_toppings, t.topping_surcharges)


def extra_charges_listed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extra_charges_listed(Tables(spark, base_dir).customer_orders)


def extra_charges_any_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extra_charges_any(Tables(spark, base_dir).customer_orders)


def line_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return line_prices(t.customer_orders, t.pizza_prices, t.pizza_toppings)


def net_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return net_profit(t.customer_orders, t.runner_orders, t.pizza_prices)
