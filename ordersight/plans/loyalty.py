"""Customer and loyalty analyses over purchases, the menu and memberships.

Purchases are a bag: identical rows are separate purchases. A purchase is *priced*
when its product is on the menu; unpriced purchases (NULL or unknown product) add
nothing to money or points. Customer ids match exactly, case and blanks included.

Scale notes: the menu is a fixed-size lookup joined by broadcast, so pricing a
purchase never shuffles. Aggregations run with partial (map-side) aggregation, which
folds a hot customer's rows before the shuffle. Member-only questions reduce purchases
to distinct (customer, day, product) rows before joining memberships, so a customer
with a huge share of rows reaches the join as at most one row per day and product.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.pricing import BONUS_PRODUCT_ID, POINTS_PER_DOLLAR, is_bonus_product, points
from ordersight.operators.ranking import keep_max, keep_min, relative_to_anchor, top_one, top_per_group
from ordersight.sources.tables import Tables

PROMO_PERIOD = (dt.date(2021, 1, 1), dt.date(2021, 1, 31))
PROMO_WEEK = (dt.date(2021, 1, 7), dt.date(2021, 1, 14))
MEMBER_WINDOW_DAYS = 7


def enrich_sales(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with product name, price and the buyer's join date.

    Nothing is dropped: unknown products get NULL name and price, non-members a NULL
    join date. The membership join is left to adaptive execution: broadcast when the
    table turns out small, otherwise a sort-merge join whose skewed partitions are split.
    """
    return (
        purchases.join(menu, "product_id", "left")
        .join(members, "customer_id", "left")
        .select("customer_id", "order_date", "product_id", "product_name", "price", "join_date")
    )


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with name and price."""
    return purchases.join(menu, "product_id").select(
        "customer_id", "order_date", "product_id", "product_name", "price"
    )


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer; NULL when none of its purchases is priced."""
    return (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever was bought."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited"))


def first_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct products each customer bought on its first priced purchase day."""
    days = priced_purchases(purchases, menu).select("customer_id", "order_date", "product_name").distinct()
    return keep_min(days, "order_date", by=["customer_id"]).select("customer_id", "product_name")


def product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        priced_purchases(purchases, menu)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("times_ordered"))
    )


def best_seller(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The one most purchased product name; ties go to the smallest name."""
    return top_one(product_counts(purchases, menu), [F.col("times_ordered").desc(), F.col("product_name").asc()])


def best_sellers_with_ties(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every product name tied for the most purchases."""
    return keep_max(product_counts(purchases, menu), "times_ordered")


def customer_favourites(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased product names, ties kept."""
    counts = (
        priced_purchases(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("times_ordered"))
    )
    return top_per_group(counts, ["customer_id"], [F.col("times_ordered").desc()], n=1, method="rank")


def _member_days(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (member, day, product name) of priced purchases, with the join date."""
    days = priced_purchases(purchases, menu).select("customer_id", "order_date", "product_name").distinct()
    return days.join(members, "customer_id")


def first_member_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced purchase of a member on its first visit day on or after joining.

    A bag: identical purchases that day give repeated rows. The first day is found on
    distinct (member, day) rows; the purchases of that day are then taken from the raw
    rows with a semi join, so copies stay separate without ever being expanded.
    """
    priced = priced_purchases(purchases, menu)
    days = priced.select("customer_id", "order_date").distinct().join(members, "customer_id")
    firsts = relative_to_anchor(days, ["customer_id"], "order_date", "join_date", "on_or_after", nearest=True).select(
        "customer_id", "order_date"
    )
    return priced.join(firsts, ["customer_id", "order_date"], "left_semi").select(
        "customer_id", "order_date", "product_name"
    )


def pre_member_products(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct products each member bought strictly before joining."""
    before = relative_to_anchor(_member_days(purchases, menu, members), ["customer_id"], "order_date", "join_date", "before")
    return before.select("customer_id", "product_name").distinct()


def pre_member_products_latest(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct products of each member's last visit day before joining."""
    latest = relative_to_anchor(
        _member_days(purchases, menu, members), ["customer_id"], "order_date", "join_date", "before", nearest=True
    )
    return latest.select("customer_id", "order_date", "product_name")


def pre_member_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and money spent by each member before joining.

    Members with any purchase before joining get a row; items count only purchases of
    menu products, and spend is NULL when there is none.
    """
    basket = (
        purchases.groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("qty"))
        .join(members, "customer_id")
        .where(F.col("order_date") < F.col("join_date"))
        .join(menu.select("product_id", "price"), "product_id", "left")
    )
    return basket.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("qty"))), F.lit(0)).cast("bigint").alias("total_items"),
        F.sum(F.col("price").cast("bigint") * F.col("qty")).alias("spend"),
    )


def sale_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_DOLLAR,
                bonus_product_id: int = BONUS_PRODUCT_ID) -> DataFrame:
    """Points per purchase row: ``rate`` per dollar, doubled for the bonus product."""
    return purchases.join(menu.select("product_id", "price"), "product_id", "left").select(
        "customer_id",
        "order_date",
        "product_id",
        points(F.col("price"), is_bonus_product(F.col("product_id"), bonus_product_id), rate).alias("points"),
    )


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_DOLLAR,
                   bonus_product_id: int = BONUS_PRODUCT_ID) -> DataFrame:
    """Points per customer, members or not; NULL when nothing is priced."""
    return sale_points(purchases, menu, rate, bonus_product_id).groupBy("customer_id").agg(F.sum("points").alias("total_points"))


def _promo_total(purchases: DataFrame, menu: DataFrame, members: DataFrame, promo_day,
                 period: tuple[dt.date, dt.date], rate: int = POINTS_PER_DOLLAR,
                 bonus_product_id: int | None = BONUS_PRODUCT_ID) -> DataFrame:
    start, end = period
    in_period = purchases.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    priced = (
        in_period.groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("qty"))
        .join(menu.select("product_id", "price"), "product_id")
        .join(members, "customer_id")
    )
    doubled = promo_day if bonus_product_id is None else is_bonus_product(F.col("product_id"), bonus_product_id) | promo_day
    return priced.groupBy("customer_id").agg(
        F.sum(points(F.col("price"), doubled, rate) * F.col("qty")).alias("total_points")
    )


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 promo_week: tuple[dt.date, dt.date] = PROMO_WEEK,
                 period: tuple[dt.date, dt.date] = PROMO_PERIOD, rate: int = POINTS_PER_DOLLAR,
                 bonus_product_id: int | None = BONUS_PRODUCT_ID) -> DataFrame:
    """Members' points for the promotion period with one fixed double-points week.

    Purchases before joining count; the bonus product and the promotion week each
    double the points, never both.
    """
    week = F.col("order_date").between(F.lit(promo_week[0]), F.lit(promo_week[1]))
    return _promo_total(purchases, menu, members, week, period, rate, bonus_product_id)


@dataclass(frozen=True)
class Scheme:
    """Settings of one loyalty scheme; both periods include their end dates."""

    name: str
    rate: int
    bonus_product_id: int | None
    promotion: tuple[dt.date, dt.date]
    counted: tuple[dt.date, dt.date]


SCHEMES = (
    Scheme("current", POINTS_PER_DOLLAR, BONUS_PRODUCT_ID, PROMO_WEEK, PROMO_PERIOD),
    Scheme("summer", 10, 4, (dt.date(2021, 7, 1), dt.date(2021, 7, 7)), (dt.date(2021, 7, 1), dt.date(2021, 7, 31))),
    Scheme("whole year", 5, None, (dt.date(2021, 12, 25), dt.date(2021, 12, 31)), (dt.date(2021, 1, 1), dt.date(2021, 12, 31))),
)


def loyalty_scheme_comparison(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                              schemes: tuple[Scheme, ...] = SCHEMES) -> DataFrame:
    """Each member's points under each scheme; no row without a menu purchase in the counted period."""
    totals = [
        promo_points(purchases, menu, members, s.promotion, s.counted, s.rate, s.bonus_product_id)
        .select(F.lit(s.name).alias("scheme"), "customer_id", "total_points")
        for s in schemes
    ]
    return reduce(DataFrame.unionByName, totals)


def promo_points_first_week(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                            window_days: int = MEMBER_WINDOW_DAYS,
                            period: tuple[dt.date, dt.date] = PROMO_PERIOD) -> DataFrame:
    """As :func:`promo_points`, but doubled in each member's own first ``window_days`` days."""
    own = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), window_days - 1))
    return _promo_total(purchases, menu, members, own, period)


def customer_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per customer seen in purchases or members.

    Membership, join date, spend, distinct visit days, points, first and last visit.
    Purchases are folded per customer first, so the outer join with memberships pairs
    one row per customer on each side.
    """
    per_row = purchases.join(menu.select("product_id", "price"), "product_id", "left")
    per_customer = per_row.groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total_spent"),
        F.count_distinct("order_date").alias("days_visited"),
        F.sum(points(F.col("price"), is_bonus_product(F.col("product_id")))).alias("total_points"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )
    flagged = members.select("customer_id", "join_date", F.lit(True).alias("_member"))
    return per_customer.join(flagged, "customer_id", "full").select(
        "customer_id",
        F.coalesce(F.col("_member"), F.lit(False)).alias("is_member"),
        "join_date",
        "total_spent",
        F.coalesce(F.col("days_visited"), F.lit(0)).cast("bigint").alias("days_visited"),
        "total_points",
        "first_visit",
        "last_visit",
    )


def member_conversion(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: first visit, join date, days from first visit to joining (negative
    when they joined before ever buying) and purchases made before joining.

    Purchases fold per (customer, day) first, so a heavy buyer reaches the membership
    join as one row per day; members who never bought have a NULL first visit and 0
    purchases before joining.
    """
    days = purchases.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    joined = members.join(days, "customer_id", "left")
    return joined.groupBy("customer_id", "join_date").agg(
        F.min("order_date").alias("first_visit"),
        F.datediff(F.col("join_date"), F.min("order_date")).alias("days_to_join"),
        F.coalesce(F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("purchases_before_join"),
    ).select("customer_id", "join_date", "first_visit", "days_to_join", "purchases_before_join")


# Jobs: read the tables under a base folder and run one analysis.

def sales_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich_sales(t.purchases, t.menu, t.members)


def customer_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_spend(t.purchases, t.menu)


def visit_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_days(Tables(spark, base_dir).purchases)


def first_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return first_purchases(t.purchases, t.menu)


def best_seller_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return best_seller(t.purchases, t.menu)


def best_sellers_with_ties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return best_sellers_with_ties(t.purchases, t.menu)


def customer_favourites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_favourites(t.purchases, t.menu)


def first_member_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return first_member_purchases(t.purchases, t.menu, t.members)


def pre_member_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pre_member_products(t.purchases, t.menu, t.members)


def pre_member_products_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pre_member_products_latest(t.purchases, t.menu, t.members)


def pre_member_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pre_member_spend(t.purchases, t.menu, t.members)


def sale_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sale_points(t.purchases, t.menu)


def loyalty_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty_points(t.purchases, t.menu)


def promo_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return promo_points(t.purchases, t.menu, t.members)


def promo_points_first_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return promo_points_first_week(t.purchases, t.menu, t.members)


def member_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return member_conversion(t.purchases, t.members)


def customer_loyalty_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_loyalty_profile(t.purchases, t.menu, t.members)


def loyalty_scheme_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty_scheme_comparison(t.purchases, t.menu, t.members)
