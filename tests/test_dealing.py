"""Joins by order id keep all partitions of a shuffle, so that no task's memory follows the whole input."""

from types import SimpleNamespace

import pytest

from ordersight.plans import fairness, ingredients, planning, summaries
from tests import seed
from tests.test_plans import plan_text


@pytest.fixture
def t(spark):
    """The small seed tables, joined as large ones are."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield SimpleNamespace(get=lambda name: getattr(seed, name)(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_sales_cube_copies_no_order_to_the_subtotals(t):
    text = plan_text(summaries.sales_cube(t.get("customer_orders"), t.get("runner_orders"), t.get("pizza_prices")))
    assert "REPARTITION_BY_NUM" in text and "Expand" not in text


def test_orphan_references_keep_their_partitions(t):
    assert "REPARTITION_BY_NUM" in plan_text(planning.orphan_references(t))


def test_ingredient_usage_keeps_its_partitions(t):
    text = plan_text(ingredients.ingredient_usage(t.get("customer_orders"), t.get("runner_orders"), t.get("pizza_recipes"), t.get("pizza_toppings")))
    assert "REPARTITION_BY_NUM" in text


def test_ingredient_lists_deal_lines_out_once_before_folding_them(t):
    text = plan_text(ingredients.ingredient_lists(t.get("customer_orders"), t.get("pizza_recipes"), t.get("pizza_toppings")))
    shuffles = [line for line in text.splitlines() if "hashpartitioning(order_id" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]


def test_rated_pairs_keep_their_partitions(t):
    text = plan_text(fairness.rated_pairs(t.get("customer_orders"), t.get("runner_orders"), t.get("rating_submissions")))
    assert "REPARTITION_BY_NUM" in text
