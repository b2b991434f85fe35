"""Trend reports agree with reference SQL; monthly sketch estimates stay within 2%."""

import pytest

from ordersight.plans import trends
from ordersight.plans import trends_sql as S
from tests.support import assert_same_bag, duckdb_rows


@pytest.mark.parametrize("job,sql", [
    (trends.runner_weekly_performance_job, S.RUNNER_WEEKLY_PERFORMANCE),
    (trends.customer_order_gaps_job, S.CUSTOMER_ORDER_GAPS),
    (trends.cancellation_summary_job, S.CANCELLATION_SUMMARY),
], ids=["runner_weekly_performance", "customer_order_gaps", "cancellation_summary"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_estimates_within_two_percent(spark, request, which):
    base = request.getfixturevalue(which)
    estimate = dict(trends.monthly_unique_orders_approx_job(spark, base).collect())
    _, rows = duckdb_rows(base, S.MONTHLY_UNIQUE_ORDERS_EXACT)
    exact = dict(rows)
    assert set(estimate) == set(exact)
    for month, count in exact.items():
        assert abs(estimate[month] - count) <= 0.02 * count, month
