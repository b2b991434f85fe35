"""Pricing analyses agree with their reference SQL on the sf0.01 and odd tables."""

import pytest

from ordersight.plans import pricing as P
from ordersight.plans import pricing_sql as S
from tests.support import assert_same_bag

CASES = [
    (P.revenue_job, S.REVENUE),
    (P.revenue_with_extras_job, S.REVENUE_WITH_EXTRAS),
    (P.extra_charges_listed_job, S.EXTRA_CHARGES_LISTED),
    (P.extra_charges_any_job, S.EXTRA_CHARGES_ANY),
    (P.line_prices_job, S.LINE_PRICES),
    (P.net_profit_job, S.NET_PROFIT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)
