"""Column functions on dirty text, including a brute-force check of the id-list rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersight.functions import (
    anchored_period_start,
    distance_km,
    duration_minutes,
    holds_value,
    id_list,
    null_placeholder,
    pickup_timestamp,
    week_friday,
)
from ordersight.functions.numeric import round_ratio


def one_column(spark, values, kind="STRING"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, expr, kind="STRING"):
    return [r[0] for r in one_column(spark, values, kind).select(expr(F.col("v"))).collect()]


def ids_by_hand(text):
    """The id-list rule written out directly: split on commas, trim spaces, keep ASCII digits."""
    if text is None:
        return []
    out = []
    for token in text.split(","):
        token = token.strip(" ")
        if token and all("0" <= ch <= "9" for ch in token) and int(token) < 2**63:
            out.append(int(token))
    return out


def test_placeholders(spark):
    values = [None, "", "null", "NULL", " ", "abc"]
    assert apply(spark, values, holds_value) == [False, False, False, True, True, True]
    assert apply(spark, values, lambda c: null_placeholder(c, trim=True)) == [None, None, None, "NULL", None, "abc"]


def test_id_lists(spark):
    values = [" 3 ", "2,  9", "4,", ", 6", "1, 1", "abc", "１２", "NaN", "", "null", None, "12\n", "\t5",
              "99999999999999999999", "007", "5,x,6", "-1"]
    assert apply(spark, values, id_list) == [
        [3], [2, 9], [4], [6], [1, 1], [], [], [], [], [], [], [], [], [], [7], [5, 6], []]


def test_id_lists_with_known_ids(spark):
    df = one_column(spark, ["1, 41, 2", None]).withColumn("known", F.create_map(F.lit(1), F.lit("a"), F.lit(2), F.lit("b")))
    assert [r[0] for r in df.select(id_list("v", F.col("known"))).collect()] == [[1, 2], []]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789 ,x-１\t", max_size=12), min_size=50, max_size=200))
def test_id_lists_match_the_rule_written_out(spark, texts):
    assert apply(spark, texts, id_list) == [ids_by_hand(t) for t in texts]


def test_measures(spark):
    distances = ["20km", "13.4 km", "23.4", "", "far", "null", None, " 5 km "]
    assert apply(spark, distances, distance_km) == [
        Decimal("20"), Decimal("13.4"), Decimal("23.4"), None, None, None, None, Decimal("5")]
    assert apply(spark, ["1.23456789km", "1234567890123km"], distance_km) == [Decimal("1.23456789"), Decimal("1234567890123")]
    durations = ["32 minutes", "20 mins", "15 minute", "25mins", "40", "0", "1.5 hours", "null", "", None]
    assert apply(spark, durations, duration_minutes) == [32, 20, 15, 25, 40, 0, 15, None, None, None]
    pickups = ["2020-01-01 18:15:34", "null", "", "2020-02-30 10:00:00", "2020-01-01T18:15:34", None]
    assert apply(spark, pickups, pickup_timestamp) == [dt.datetime(2020, 1, 1, 18, 15, 34), None, None, None, None, None]


def test_week_labels(spark):
    days = [dt.date(2021, 1, 4), dt.date(2021, 1, 10), dt.date(2021, 1, 1), dt.date(2020, 12, 31)]
    assert apply(spark, days, week_friday, "DATE") == [
        dt.date(2021, 1, 8), dt.date(2021, 1, 8), dt.date(2021, 1, 1), dt.date(2021, 1, 1)]
    assert apply(spark, days, lambda c: anchored_period_start(c, "2021-01-01"), "DATE") == [
        dt.date(2021, 1, 1), dt.date(2021, 1, 8), dt.date(2021, 1, 1), dt.date(2020, 12, 25)]


def test_round_ratio_is_exact(spark):
    pairs = [(37, 2), (-37, 2), (2, 3), (1, 3), (5, 1000), (180000000000000, 7), (0, 5), (5, 0), (None, 2)]
    df = spark.createDataFrame(pairs, "a BIGINT, b BIGINT")
    got = [tuple(r) for r in df.select(round_ratio("a", "b", 0), round_ratio("a", "b", 2)).collect()]
    assert got == [(19.0, 18.5), (-19.0, -18.5), (1.0, 0.67), (0.0, 0.33), (0.0, 0.01),
                   (25714285714286.0, 25714285714285.71), (0.0, 0.0), (None, None), (None, None)]


def test_with_minutes_between(spark):
    from ordersight.operators.periods import with_minutes_between

    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10, 0, 50), dt.datetime(2020, 1, 1, 10, 10, 10))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert with_minutes_between(df, "a", "b").collect()[0].minutes == 10
    assert with_minutes_between(df, "a", "b", mode="elapsed").collect()[0].minutes == 9
