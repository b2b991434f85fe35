"""Topping use by week agrees with SQL, and its forecasts look only at earlier weeks."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordersight.plans import forecasts, ingredients_sql
from ordersight.sources.tables import Tables
from tests.support import assert_same_bag


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_use_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    assert_same_bag(forecasts.weekly_topping_use(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings).where("used > 0"),
                    base, ingredients_sql.WEEKLY_TOPPING_USE)


def test_forecast_beats_repeating_last_week_and_never_looks_ahead(spark, sf001):
    t = Tables(spark, sf001)
    forecast = lambda lines: forecasts.topping_demand_forecast(lines, t.runner_orders, t.pizza_recipes, t.pizza_toppings).collect()
    rows = forecast(t.customer_orders)
    by_topping = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.week_start):
        by_topping[row.topping_id].append(row)
    assert len(by_topping) == 40 and {len(weeks) for weeks in by_topping.values()} == {27}
    assert all((row.actual is None) == (row.week_start == dt.date(2021, 12, 27)) for row in rows)
    pairs = [(b.actual, b.forecast, a.actual) for weeks in by_topping.values() for a, b in zip(weeks, weeks[1:-1], strict=False)]
    assert sum(abs(actual - guess) for actual, guess, _ in pairs) <= 0.9 * sum(abs(actual - last) for actual, _, last in pairs)

    # Without the orders from 1 November on, the forecasts up to that week stay the same.
    cut = dt.date(2021, 11, 1)
    earlier = {(r.week_start, r.topping_id): r.forecast for r in forecast(t.customer_orders.where(F.to_date("order_time") < F.lit(cut)))}
    shared = [r for r in rows if r.week_start <= cut]
    assert shared and all(earlier[r.week_start, r.topping_id] == pytest.approx(r.forecast) for r in shared)


def test_no_orders_give_no_forecast(spark, sf001):
    t = Tables(spark, sf001)
    assert forecasts.topping_demand_forecast(t.customer_orders.limit(0), t.runner_orders, t.pizza_recipes, t.pizza_toppings).collect() == []
