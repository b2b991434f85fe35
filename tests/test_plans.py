"""Plan properties: no Python in the plans, filters reach the scans, lookups broadcast,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest

from ordersight.plans import delivery, ingredients, loyalty, orders, pricing
from ordersight.sources.tables import Tables


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [
    loyalty.customer_favourites_job, loyalty.first_member_purchases_job, loyalty.promo_points_job,
    orders.daily_order_kpis_job, delivery.pickup_wait_job, delivery.runner_scorecard_job,
    ingredients.line_labels_job, ingredients.ingredient_lists_job, ingredients.ingredient_usage_per_line_job,
    pricing.net_profit_job, pricing.line_prices_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(loyalty.promo_points_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2021-01-01)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(orders.hourly_volume_job(spark, sf001))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in text


def test_lookups_join_by_broadcast(spark, sf001):
    text = plan_text(loyalty.customer_spend_job(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_overall_maximum_uses_no_global_window(spark, sf001):
    text = plan_text(orders.largest_deliveries_job(spark, sf001))
    assert "Window" not in text


@pytest.mark.parametrize("analysis", [
    lambda t, lines: orders.change_counts(lines, t.runner_orders),
    lambda t, lines: delivery.pickup_wait(lines, t.runner_orders),
    lambda t, lines: ingredients.ingredient_lists(lines, t.pizza_recipes, t.pizza_toppings),
    lambda t, lines: ingredients.line_labels(lines, t.pizza_names, t.pizza_toppings),
])
def test_partitioning_does_not_change_results(spark, sf001, analysis):
    t = Tables(spark, sf001)
    lines = t.customer_orders
    one = Counter(tuple(r) for r in analysis(t, lines).collect())
    many = Counter(tuple(r) for r in analysis(t, lines.repartition(5, "customer_id")).collect())
    assert one == many


def hash_exchange_children(text: str) -> list[str]:
    """For each hash-partitioned exchange in a formatted plan, the operator feeding it."""
    tree, _, details = text.partition("\n\n\n")
    hashed = set()
    for section in details.split("\n\n"):
        head = re.match(r"\s*\((\d+)\) Exchange\b", section)
        if head and re.search(r"^Arguments: hashpartitioning", section, re.M):
            hashed.add(head.group(1))
    lines = tree.splitlines()
    children = []
    for i, line in enumerate(lines):
        found = re.search(r"Exchange \((\d+)\)", line)
        if found and "Broadcast" not in line and found.group(1) in hashed and i + 1 < len(lines):
            children.append(lines[i + 1].strip(" :+-"))
    return children


def test_spark_decides_on_broadcasts_by_size(spark, sf001):
    """A lookup is not marked for broadcast, so one that outgrows Spark's bound joins by shuffle."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = plan_text(loyalty.customer_spend_job(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_text(loyalty.customer_spend_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_no_line_is_dealt_out_again(spark, sf001):
    assert "RoundRobin" not in plan_text(ingredients.ingredient_lists_job(spark, sf001))
