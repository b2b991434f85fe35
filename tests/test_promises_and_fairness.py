"""Arrival promises hold for later orders, and fair ratings solve their equations exactly."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.plans import fairness, fairness_sql, promises, promises_sql
from ordersight.sources.tables import Tables
from tests.support import assert_same_bag, duckdb_rows

ORDERS = "order_id long, order_time timestamp_ntz, distance_km double, actual_min long"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrivals_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    assert_same_bag(promises.arrived_orders(t.customer_orders, t.runner_orders), base, promises_sql.ARRIVED_ORDERS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_promises_hold_for_later_orders(spark, request, which):
    base = request.getfixturevalue(which)
    rows = promises.arrival_time_promises_job(spark, base).collect()
    _, arrived = duckdb_rows(base, promises_sql.ARRIVED_ORDERS)
    first = dt.datetime(2021, 7, 1)
    assert {(r.order_id, r.order_time, r.actual_min) for r in rows} == {(o, at, m) for o, at, _, m in arrived if at >= first}
    mean = np.mean([m for _, at, _, m in arrived if at < first])
    assert sum(abs(r.actual_min - r.expected_min) for r in rows) <= 0.9 * sum(abs(r.actual_min - mean) for r in rows)
    assert 0.85 <= np.mean([r.actual_min <= r.promised_min for r in rows]) <= 0.95


def test_promise_is_a_line_and_a_reserve(spark):
    at = dt.datetime(2021, 1, 1)
    # 10 minutes and 3 a km; every tenth order is 5 minutes late on short ways and 40 on long ones.
    orders = spark.createDataFrame([(i, at, float(km), 10 + 3 * km + (i % 10 == 0) * late) for km, late in ((2, 5), (20, 40)) for i in range(100)], ORDERS)
    model = promises.learn_arrivals(orders, bands=4, kept_share=0.95)
    near, far = promises.promise_arrivals(spark.createDataFrame([(1, at, 1.0, 0), (2, at, 25.0, 0)], ORDERS), model).orderBy("order_id").collect()
    assert (near.promised_min - near.expected_min, far.promised_min - far.expected_min) == pytest.approx((4.5, 36))
    assert (far.expected_min - near.expected_min) == pytest.approx(24 * (3 + 3.5 / 18))


def test_promises_without_earlier_orders_or_with_one_distance(spark):
    at = dt.datetime(2021, 1, 1)
    orders = spark.createDataFrame([(1, at, 4.0, 20), (2, at, 4.0, 30)], ORDERS)
    none, = promises.promise_arrivals(orders.limit(1), promises.learn_arrivals(orders.limit(0))).collect()
    assert (none.expected_min, none.promised_min) == (None, None)
    some = promises.promise_arrivals(orders, promises.learn_arrivals(orders)).collect()
    assert [(r.expected_min, r.promised_min) for r in some] == [(25, 30), (25, 30)]


def exact(orders, penalty=5.0):
    """Rated orders, mean and fair rating of each courier, from the whole system of equations."""
    couriers, customers = sorted({o[0] for o in orders}), sorted({o[1] for o in orders})
    place = {("courier", c): i for i, c in enumerate(couriers)} | {("customer", u): i + len(couriers) for i, u in enumerate(customers)}
    matrix, right = penalty * np.eye(len(place)), np.zeros(len(place))
    mean = np.mean([r for *_, r in orders])
    for courier, customer, rating in orders:
        both = [place["courier", courier], place["customer", customer]]
        matrix[np.ix_(both, both)] += 1
        right[both] += rating - mean
    quality, own = np.linalg.solve(matrix, right), {c: [r for k, _, r in orders if k == c] for c in couriers}
    return {c: (len(own[c]), np.mean(own[c]), mean + quality[place["courier", c]]) for c in couriers}


def assert_exact(df, orders):
    got, want = {r.runner_id: tuple(r)[1:] for r in df.collect()}, exact(orders)
    assert got.keys() == want.keys()
    assert all(got[c] == pytest.approx(want[c], abs=1e-7) for c in want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fair_ratings_solve_the_whole_system(spark, request, which):
    base = request.getfixturevalue(which)
    _, orders = duckdb_rows(base, fairness_sql.RATED_ORDERS)
    assert_exact(fairness.fair_courier_ratings_job(spark, base), [o[1:] for o in orders if None not in o])


def test_strict_customers_do_not_lower_a_fair_rating(spark, scratch_dir):
    # Couriers 1 and 2 get the same from the customer whom they share; only courier 1 also serves a strict one, as does courier 3.
    orders = [(1, 10, 4)] * 5 + [(2, 10, 4)] * 5 + [(1, 20, 1)] * 20 + [(3, 20, 1)] * 20
    pairs = spark.createDataFrame(orders, "runner_id long, customer_id long, rating long").groupBy("runner_id", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("rating").alias("points"))
    found = fairness.fair_courier_ratings(pairs, scratch_dir)
    assert_exact(found, orders)
    rows = {r.runner_id: r for r in found.collect()}
    assert rows[2].mean_rating - rows[1].mean_rating > 2 > 1 > rows[2].fair_rating - rows[1].fair_rating
    assert fairness.fair_courier_ratings(pairs.limit(0), f"{scratch_dir}/none").collect() == []
