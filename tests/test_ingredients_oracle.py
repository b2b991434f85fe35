"""Ingredient analyses agree with their reference SQL on the sf0.01 and odd tables."""

import pytest

from ordersight.plans import ingredients as I
from ordersight.plans import ingredients_sql as S
from tests.support import assert_same_bag

CASES = [
    (I.standard_ingredients_job, S.STANDARD_INGREDIENTS),
    (I.top_extras_job, S.TOP_EXTRAS),
    (I.top_exclusions_job, S.TOP_EXCLUSIONS),
    (I.line_labels_job, S.LINE_LABELS),
    (I.line_ingredients_job, S.LINE_INGREDIENTS),
    (I.ingredient_lists_per_line_job, S.INGREDIENT_LISTS_PER_LINE),
    (I.ingredient_lists_job, S.INGREDIENT_LISTS),
    (I.ingredient_usage_job, S.INGREDIENT_USAGE),
    (I.ingredient_usage_per_line_job, S.INGREDIENT_USAGE_PER_LINE),
    (I.topping_tokens_job, S.TOPPING_TOKENS),
    (I.order_lines_bad_tokens_job, S.ORDER_LINES_BAD_TOKENS),
    (I.order_lines_clean_job, S.ORDER_LINES_CLEAN),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_bag(job(spark, base), base, sql, job.__name__)
