"""Planning reports agree with reference SQL; stored sketches stay within 2% and reruns replace."""

import pytest

from ordersight.plans import loyalty, loyalty_sql, planning
from ordersight.plans import planning_sql as S
from tests.support import assert_same_bag, duckdb_rows


@pytest.mark.parametrize("job,sql", [
    (planning.customer_retention_cohorts_job, S.CUSTOMER_RETENTION_COHORTS),
    (planning.products_bought_together_job, S.PRODUCTS_BOUGHT_TOGETHER),
    (planning.courier_staffing_profile_job, S.COURIER_STAFFING_PROFILE),
    (planning.orphan_references_job, S.ORPHAN_REFERENCES),
    (planning.order_ledger_build_job, S.ORDER_LEDGER_BUILD),
    (loyalty.loyalty_scheme_comparison_job, loyalty_sql.LOYALTY_SCHEME_COMPARISON),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)


def test_stored_sketches_stay_close_after_a_rerun(spark, sf001):
    planning.daily_order_sketches_store_job(spark, sf001)
    rows = planning.daily_order_sketches_store_job(spark, sf001).collect()
    exact = {row[0]: row[1:] for row in duckdb_rows(sf001, S.DAILY_AND_WEEKLY_ORDERS_EXACT)[1]}
    assert sorted(row[0] for row in rows) == sorted(exact)
    for date, *estimates in rows:
        for estimate, count in zip(estimates, exact[date], strict=True):
            assert abs(estimate - count) <= 0.02 * count, date
