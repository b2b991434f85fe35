"""A small worked example with hand-checked answers.

The rows are made up for the tests: three loyalty customers and six pizza orders,
small enough to check by eye. Dirty spellings are deliberate: '', 'null' and NULL
placeholders, units in text, ids in text.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

D = dt.date
T = dt.datetime


def purchases(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        ("P", D(2021, 1, 2), 2), ("P", D(2021, 1, 2), 3), ("P", D(2021, 1, 6), 1), ("P", D(2021, 1, 8), 1),
        ("P", D(2021, 1, 13), 2), ("Q", D(2021, 1, 3), 2), ("Q", D(2021, 1, 5), 1), ("Q", D(2021, 1, 5), 3),
        ("Q", D(2021, 1, 12), 2), ("Q", D(2021, 1, 30), 3), ("Q", D(2021, 2, 3), 1), ("R", D(2021, 1, 4), 3),
        ("R", D(2021, 1, 4), 3), ("R", D(2021, 1, 9), 3),
    ]
    return spark.createDataFrame(rows + (extra or []), "customer_id STRING, order_date DATE, product_id BIGINT")


def menu(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "gyoza", 8), (2, "laksa", 14), (3, "mochi", 5)],
        "product_id BIGINT, product_name STRING, price INT",
    )


def members(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("P", D(2021, 1, 6)), ("Q", D(2021, 1, 12))], "customer_id STRING, join_date DATE")


def runners(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [(1, D(2021, 1, 2)), (2, D(2021, 1, 5)), (3, D(2021, 1, 5)), (4, D(2021, 1, 16))]
    return spark.createDataFrame(rows + (extra or []), "runner_id BIGINT, registration_date DATE")


def customer_orders(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        (31, 501, 1, "", "", T(2021, 3, 1, 12, 10, 0)),
        (32, 502, 2, "null", None, T(2021, 3, 1, 12, 40, 30)),
        (32, 502, 1, "3", "", T(2021, 3, 1, 12, 40, 30)),
        (33, 501, 1, "3", "6, 6", T(2021, 3, 2, 18, 5, 0)),
        (33, 501, 1, "3", "6, 6", T(2021, 3, 2, 18, 5, 0)),
        (33, 501, 2, "", "", T(2021, 3, 2, 18, 5, 0)),
        (34, 503, 2, None, "1", T(2021, 3, 5, 18, 20, 0)),
        (35, 502, 1, "5, 7", "2", T(2021, 3, 5, 20, 0, 0)),
        (36, 504, 2, "", "null", T(2021, 3, 6, 20, 15, 10)),
        (36, 504, 2, "4", "8, 1", T(2021, 3, 6, 20, 15, 10)),
    ]
    return spark.createDataFrame(
        rows + (extra or []),
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    )


def runner_orders(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        (31, 1, "2021-03-01 12:22:00", "6km", "18 minutes", ""),
        (32, 1, "2021-03-01 13:00:30", "7.5 km", "25mins", None),
        (33, 2, "2021-03-02 18:15:00", "12", "30", "null"),
        (34, 2, "2021-03-05 18:44:00", "9km", "20 mins", ""),
        (35, 3, "null", "null", "null", "Customer Cancellation"),
        (36, 3, "2021-03-06 20:35:10", "4.2km", "12minutes", None),
    ]
    return spark.createDataFrame(
        rows + (extra or []),
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING",
    )


def pizza_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Smokehouse"), (2, "Garden")], "pizza_id BIGINT, pizza_name STRING")


def pizza_recipes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "1, 3, 5, 7"), (2, "2, 4, 5")], "pizza_id BIGINT, toppings STRING"
    )


def pizza_toppings(spark: SparkSession) -> DataFrame:
    names = ["Ham", "basil", "Onion Jam", "Olives", "Mozzarella", "Corn", "Chili", "Rocket"]
    return spark.createDataFrame(list(enumerate(names, start=1)), "topping_id BIGINT, topping_name STRING")


def pizza_prices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, Decimal("11.50")), (2, Decimal("9.00"))], "pizza_id BIGINT, price DECIMAL(12,2)")


def rating_submissions(spark: SparkSession) -> DataFrame:
    # Made up for the test: an edited rating that was sent twice, one out of range and one
    # for an order that was cancelled.
    rows = [
        (31, 4, T(2021, 3, 2, 9, 0, 0)), (32, 2, T(2021, 3, 2, 9, 0, 0)), (32, 5, T(2021, 3, 3, 9, 0, 0)),
        (32, 5, T(2021, 3, 3, 9, 0, 0)), (33, 3, T(2021, 3, 3, 8, 0, 0)), (34, 9, T(2021, 3, 6, 9, 0, 0)),
        (35, 4, T(2021, 3, 6, 9, 0, 0)), (36, 1, T(2021, 3, 7, 9, 0, 0)),
    ]
    return spark.createDataFrame(rows, "order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ")


def topping_surcharges(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, Decimal("2.00")), (8, Decimal("0.00"))], "topping_id BIGINT, surcharge DECIMAL(12,2)")
