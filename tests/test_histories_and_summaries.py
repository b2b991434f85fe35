"""Courier histories and management summaries agree with their reference SQL and with totals over whole histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersight.operators.history import so_far
from ordersight.plans import couriers, couriers_sql, summaries, summaries_sql
from tests import seed
from tests.support import assert_same_bag

CASES = [
    (couriers.rating_training_rows_job, couriers_sql.RATING_TRAINING_ROWS),
    (couriers.courier_shifts_job, couriers_sql.COURIER_SHIFTS),
    (summaries.delivery_service_levels_job, summaries_sql.DELIVERY_SERVICE_LEVELS),
    (summaries.customer_rfm_scores_job, summaries_sql.CUSTOMER_RFM_SCORES),
    (summaries.sales_cube_job, summaries_sql.SALES_CUBE),
    (summaries.order_lines_reconcile_job, summaries_sql.ORDER_LINES_RECONCILE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)


def test_history_in_pieces_equals_the_whole(spark):
    rows = spark.createDataFrame([(k, t, t * 7 % 5 if t % 4 else None) for k in "ab" for t in range(0, 40, 1 + (k == "b"))], "k STRING, t INT, v INT")
    found = so_far(rows, ["k"], "t", F.floor(F.col("t") / 6), totals={"total": "v"}, latest={"top": "v"}).collect()
    assert len(found) == 60
    for row in found:
        before = [r.v for r in found if r.k == row.k and r.t < row.t and r.v is not None]
        assert (row.total, row.top) == (sum(before), max(before, default=None))


def test_shifts_by_hand(spark):
    T = lambda h, m: f"2021-03-07 {h:02}:{m:02}:00"
    trips = seed.runner_orders(spark).limit(0).union(spark.createDataFrame([
        (1, 1, T(22, 0), "1km", "30 minutes", None), (2, 1, T(22, 10), "1km", "5 minutes", None), (3, 1, T(22, 30), "1km", "60", None),
        (4, 1, "2021-03-08 00:30:00", "1km", "10", None), (5, 1, "2021-03-08 01:40:01", "1km", "10", None), (5, 1, "2021-03-08 01:40:01", "1km", "10", None),
    ], seed.runner_orders(spark).schema))
    day = dt.datetime(2021, 3, 8)
    assert sorted(map(tuple, couriers.courier_shifts(trips).collect())) == [
        (1, dt.datetime(2021, 3, 7, 22), day.replace(minute=40), 4, 6000, 2),
        (1, day.replace(hour=1, minute=40, second=1), day.replace(hour=1, minute=50, second=1), 1, 600, 0)]
