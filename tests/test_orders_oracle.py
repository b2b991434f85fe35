"""Order-volume analyses agree with their reference SQL on the sf0.01 and odd tables."""

import pytest

from ordersight.plans import orders as O
from ordersight.plans import orders_sql as S
from tests.support import assert_same_bag, duckdb_rows

CASES = [
    (O.items_ordered_job, S.ITEMS_ORDERED),
    (O.unique_orders_job, S.UNIQUE_ORDERS),
    (O.deliveries_per_runner_job, S.DELIVERIES_PER_RUNNER),
    (O.delivered_per_product_job, S.DELIVERED_PER_PRODUCT),
    (O.customer_product_mix_job, S.CUSTOMER_PRODUCT_MIX),
    (O.customer_product_mix_all_job, S.CUSTOMER_PRODUCT_MIX_ALL),
    (O.largest_deliveries_job, S.LARGEST_DELIVERIES),
    (O.change_counts_job, S.CHANGE_COUNTS),
    (O.fully_customised_job, S.FULLY_CUSTOMISED),
    (O.hourly_volume_job, S.HOURLY_VOLUME),
    (O.weekday_volume_job, S.WEEKDAY_VOLUME),
    (O.weekday_order_volume_job, S.WEEKDAY_ORDER_VOLUME),
    (O.daily_order_kpis_job, S.DAILY_ORDER_KPIS),
    (O.pizza_sales_summary_job, S.PIZZA_SALES_SUMMARY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_orders_within_two_percent(spark, request, which):
    base = request.getfixturevalue(which)
    (estimate,) = O.unique_orders_approx_job(spark, base).collect()[0]
    _, rows = duckdb_rows(base, S.UNIQUE_ORDERS)
    exact = rows[0][0]
    assert abs(estimate - exact) <= 0.02 * exact
