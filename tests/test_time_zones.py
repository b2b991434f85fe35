"""Time-sensitive analyses give the same answers whatever the session time zone."""

import pytest

from ordersight.plans import delivery, delivery_sql, orders, orders_sql, trends, trends_sql
from ordersight.sources import loads, loads_sql
from tests.support import assert_same_bag

CASES = [
    (delivery.pickup_wait_job, delivery_sql.PICKUP_WAIT),
    (delivery.pickup_wait_elapsed_job, delivery_sql.PICKUP_WAIT_ELAPSED),
    (delivery.delivery_report_job, delivery_sql.DELIVERY_REPORT),
    (delivery.weekly_signups_job, delivery_sql.WEEKLY_SIGNUPS),
    (orders.hourly_volume_job, orders_sql.HOURLY_VOLUME),
    (orders.weekday_volume_job, orders_sql.WEEKDAY_VOLUME),
    (orders.daily_order_kpis_job, orders_sql.DAILY_ORDER_KPIS),
    (trends.runner_weekly_performance_job, trends_sql.RUNNER_WEEKLY_PERFORMANCE),
    (loads.order_lines_append_job, loads_sql.ORDER_LINES_APPEND),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_in_any_zone(spark, sf001, zone, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_bag(job(spark, sf001), sf001, sql, f"{job.__name__} in {zone}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
