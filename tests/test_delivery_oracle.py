"""Delivery and rating analyses agree with their reference SQL on sf0.01 and odd tables."""

import pytest

from ordersight.plans import delivery as D
from ordersight.plans import delivery_sql as S
from ordersight.plans import ratings as R
from tests.support import assert_same_bag

CASES = [
    (D.weekly_signups_job, S.WEEKLY_SIGNUPS),
    (D.weekly_signups_anchored_job, S.WEEKLY_SIGNUPS_ANCHORED),
    (D.pickup_wait_job, S.PICKUP_WAIT),
    (D.pickup_wait_per_order_job, S.PICKUP_WAIT_PER_ORDER),
    (D.pickup_wait_elapsed_job, S.PICKUP_WAIT_ELAPSED),
    (D.prep_time_by_size_job, S.PREP_TIME_BY_SIZE),
    (D.customer_distance_job, S.CUSTOMER_DISTANCE),
    (D.customer_distance_per_order_job, S.CUSTOMER_DISTANCE_PER_ORDER),
    (D.duration_spread_job, S.DURATION_SPREAD),
    (D.delivery_speed_job, S.DELIVERY_SPEED),
    (D.success_rate_job, S.SUCCESS_RATE),
    (D.trips_clean_job, S.TRIPS_CLEAN),
    (D.trips_unparsed_job, S.TRIPS_UNPARSED),
    (D.delivery_report_job, S.DELIVERY_REPORT),
    (D.runner_scorecard_job, S.RUNNER_SCORECARD),
    (R.order_ratings_job, S.ORDER_RATINGS),
    (R.order_ratings_sample_job, S.ORDER_RATINGS_SAMPLE),
    (R.rating_submissions_validate_job, S.RATING_SUBMISSIONS_VALIDATE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)
