"""Loyalty analyses agree with their reference SQL on the sf0.01 and odd tables."""

import pytest

from ordersight.plans import loyalty as L
from ordersight.plans import loyalty_sql as S
from tests.support import assert_same_bag

CASES = [
    (L.sales_enriched_job, S.SALES_ENRICHED),
    (L.customer_spend_job, S.CUSTOMER_SPEND),
    (L.visit_days_job, S.VISIT_DAYS),
    (L.first_purchases_job, S.FIRST_PURCHASES),
    (L.best_seller_job, S.BEST_SELLER),
    (L.best_sellers_with_ties_job, S.BEST_SELLERS_WITH_TIES),
    (L.customer_favourites_job, S.CUSTOMER_FAVOURITES),
    (L.first_member_purchases_job, S.FIRST_MEMBER_PURCHASES),
    (L.pre_member_products_job, S.PRE_MEMBER_PRODUCTS),
    (L.pre_member_products_latest_job, S.PRE_MEMBER_PRODUCTS_LATEST),
    (L.pre_member_spend_job, S.PRE_MEMBER_SPEND),
    (L.sale_points_job, S.SALE_POINTS),
    (L.loyalty_points_job, S.LOYALTY_POINTS),
    (L.promo_points_job, S.PROMO_POINTS),
    (L.promo_points_first_week_job, S.PROMO_POINTS_FIRST_WEEK),
    (L.customer_loyalty_profile_job, S.CUSTOMER_LOYALTY_PROFILE),
    (L.member_conversion_job, S.MEMBER_CONVERSION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)
