"""Every analysis on the small worked example, against hand-checked answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from ordersight.plans import delivery, ingredients, loyalty, orders, pricing, ratings
from tests import seed

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    class Seed:
        purchases = seed.purchases(spark)
        menu = seed.menu(spark)
        members = seed.members(spark)
        runners = seed.runners(spark)
        lines = seed.customer_orders(spark)
        trips = seed.runner_orders(spark)
        names = seed.pizza_names(spark)
        recipes = seed.pizza_recipes(spark)
        toppings = seed.pizza_toppings(spark)
        prices = seed.pizza_prices(spark)
        submissions = seed.rating_submissions(spark)
    return Seed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def as_dict(df):
    return {r[0]: (r[1] if len(r) == 2 else tuple(r[1:])) for r in df.collect()}


def test_loyalty_totals(t):
    assert as_dict(loyalty.customer_spend(t.purchases, t.menu)) == {"P": 49, "Q": 54, "R": 15}
    assert as_dict(loyalty.visit_days(t.purchases)) == {"P": 4, "Q": 5, "R": 2}
    assert as_dict(loyalty.loyalty_points(t.purchases, t.menu)) == {"P": 650, "Q": 700, "R": 150}
    assert as_dict(loyalty.promo_points(t.purchases, t.menu, t.members)) == {"P": 790, "Q": 680}
    assert as_dict(loyalty.promo_points_first_week(t.purchases, t.menu, t.members)) == {"P": 650, "Q": 680}
    assert as_dict(loyalty.pre_member_spend(t.purchases, t.menu, t.members)) == {"P": (2, 19), "Q": (3, 27)}


def test_loyalty_settings(t):
    # Five points a dollar, with laksa as the bonus product.
    assert as_dict(loyalty.loyalty_points(t.purchases, t.menu, rate=5, bonus_product_id=2)) == {"P": 385, "Q": 410, "R": 75}
    february = (D(2021, 2, 1), D(2021, 2, 28))
    assert as_dict(loyalty.promo_points(t.purchases, t.menu, t.members, period=february)) == {"Q": 160}


def test_loyalty_favourites(t):
    assert rows(loyalty.first_purchases(t.purchases, t.menu)) == [
        ("P", "laksa"), ("P", "mochi"), ("Q", "laksa"), ("R", "mochi")]
    assert rows(loyalty.best_seller(t.purchases, t.menu)) == [("mochi", 6)]
    assert rows(loyalty.best_sellers_with_ties(t.purchases, t.menu)) == [("mochi", 6)]
    assert rows(loyalty.customer_favourites(t.purchases, t.menu)) == [
        ("P", "gyoza", 2), ("P", "laksa", 2), ("Q", "gyoza", 2), ("Q", "laksa", 2), ("Q", "mochi", 2), ("R", "mochi", 3)]


def test_membership_windows(t):
    assert rows(loyalty.first_member_purchases(t.purchases, t.menu, t.members)) == [
        ("P", D(2021, 1, 6), "gyoza"), ("Q", D(2021, 1, 12), "laksa")]
    assert rows(loyalty.pre_member_products(t.purchases, t.menu, t.members)) == [
        ("P", "laksa"), ("P", "mochi"), ("Q", "gyoza"), ("Q", "laksa"), ("Q", "mochi")]
    assert rows(loyalty.pre_member_products_latest(t.purchases, t.menu, t.members)) == [
        ("P", D(2021, 1, 2), "laksa"), ("P", D(2021, 1, 2), "mochi"), ("Q", D(2021, 1, 5), "gyoza"), ("Q", D(2021, 1, 5), "mochi")]


def test_loyalty_edge_cases(spark):
    menu, members = seed.menu(spark), seed.members(spark)
    # P buys laksa on 2021-01-14: inside the fixed promotion week, outside P's own.
    laksa = seed.purchases(spark, [("P", D(2021, 1, 14), 2)])
    assert as_dict(loyalty.promo_points(laksa, menu, members))["P"] == 790 + 280
    assert as_dict(loyalty.promo_points_first_week(laksa, menu, members))["P"] == 650 + 140
    # Q buys mochi on 2021-01-15: inside Q's own first week only.
    mochi = seed.purchases(spark, [("Q", D(2021, 1, 15), 3)])
    assert as_dict(loyalty.promo_points(mochi, menu, members))["Q"] == 680 + 50
    assert as_dict(loyalty.promo_points_first_week(mochi, menu, members))["Q"] == 680 + 100
    # A second identical gyoza on P's join day repeats the row.
    twice = seed.purchases(spark, [("P", D(2021, 1, 6), 1)])
    assert rows(loyalty.first_member_purchases(twice, menu, members)).count(("P", D(2021, 1, 6), "gyoza")) == 2
    # R buys two laksa: laksa ties mochi; the single best seller is the smaller name.
    tie = seed.purchases(spark, [("R", D(2021, 1, 8), 2)] * 2)
    assert rows(loyalty.best_seller(tie, menu)) == [("laksa", 6)]
    assert rows(loyalty.best_sellers_with_ties(tie, menu)) == [("laksa", 6), ("mochi", 6)]
    # A product missing from the menu keeps the sale and adds nothing.
    unknown = seed.purchases(spark, [("P", D(2021, 1, 20), 99), ("P", D(2021, 1, 20), None)])
    assert loyalty.enrich_sales(unknown, menu, members).count() == 16
    assert as_dict(loyalty.customer_spend(unknown, menu))["P"] == 49


def test_order_counts(t):
    assert rows(orders.items_ordered(t.lines)) == [(10,)]
    assert rows(orders.unique_orders(t.lines)) == [(6,)]
    assert as_dict(orders.deliveries_per_runner(t.trips)) == {1: 2, 2: 2, 3: 1}
    assert as_dict(orders.delivered_per_product(t.lines, t.trips, t.names)) == {"Smokehouse": 4, "Garden": 5}
    assert rows(orders.largest_deliveries(t.lines, t.trips)) == [(33, 3)]
    assert as_dict(orders.change_counts(t.lines, t.trips)) == {501: (2, 2), 502: (1, 1), 503: (1, 0), 504: (1, 1)}
    assert rows(orders.fully_customised(t.lines, t.trips)) == [(3,)]


def test_product_mix(t):
    assert rows(orders.customer_product_mix(t.lines, t.trips, t.names)) == [
        (501, "Garden", 1), (501, "Smokehouse", 3), (502, "Garden", 1), (502, "Smokehouse", 1), (503, "Garden", 1), (504, "Garden", 2)]
    everything = as_dict(orders.customer_product_mix(t.lines, t.trips, t.names, delivered_only=False)
                         .selectExpr("concat(customer_id, pizza_name)", "ordered"))
    assert everything["502Smokehouse"] == 2 and everything["501Garden"] == 1


def test_volumes(t):
    assert as_dict(orders.hourly_volume(t.lines)) == {12: 3, 18: 4, 20: 3}
    assert as_dict(orders.weekday_volume(t.lines)) == {"Mon": 3, "Tue": 3, "Fri": 2, "Sat": 2}
    assert as_dict(orders.weekday_order_volume(t.lines)) == {"Mon": 2, "Tue": 1, "Fri": 2, "Sat": 1}


def test_signups(t, spark):
    assert as_dict(delivery.weekly_signups(t.runners)) == {D(2021, 1, 1): 1, D(2021, 1, 8): 2, D(2021, 1, 15): 1}
    assert as_dict(delivery.weekly_signups_anchored(t.runners)) == {D(2021, 1, 1): 3, D(2021, 1, 15): 1}
    # A Monday sign-up: labelled by that week's Friday, or by the anchored period start.
    monday = seed.runners(spark, [(5, D(2021, 1, 4))])
    assert as_dict(delivery.weekly_signups(monday))[D(2021, 1, 8)] == 3
    assert as_dict(delivery.weekly_signups_anchored(monday))[D(2021, 1, 1)] == 4


def test_waits(t):
    assert as_dict(delivery.pickup_wait(t.lines, t.trips)) == {1: 17.0, 2: 14.0, 3: 20.0}
    assert as_dict(delivery.pickup_wait(t.lines, t.trips, grain="order")) == {1: 16.0, 2: 17.0, 3: 20.0}
    assert as_dict(delivery.pickup_wait(t.lines, t.trips, minutes="elapsed")) == {1: 17.0, 2: 14.0, 3: 20.0}
    assert as_dict(delivery.prep_time_by_size(t.lines, t.trips)) == {1: 18.0, 2: 20.0, 3: 10.0}


def test_distances_and_speeds(t):
    assert as_dict(delivery.customer_distance(t.lines, t.trips)) == {501: 10.5, 502: 7.5, 503: 9.0, 504: 4.2}
    assert as_dict(delivery.customer_distance(t.lines, t.trips, grain="order"))[501] == 9.0
    assert rows(delivery.duration_spread(t.trips)) == [(18,)]
    speeds = {r.order_id: r.speed_km_per_hour for r in delivery.delivery_speed(t.trips).collect()}
    assert speeds == {31: 20.0, 32: 18.0, 33: 24.0, 34: 27.0, 36: 21.0}
    assert as_dict(delivery.success_rate(t.trips)) == {1: 100.0, 2: 100.0, 3: 50.0}


def test_trip_edge_cases(spark):
    lines = seed.customer_orders(spark)
    # Runner 4 gets one cancelled order; one trip has an unreadable distance and zero
    # duration, another a distance far beyond any real one.
    trips = seed.runner_orders(spark, [(41, 4, "null", "null", "null", "Customer Cancellation"),
                                       (42, 3, "2021-03-07 10:00:00", "far", "0", ""),
                                       (43, 3, "2021-03-07 11:00:00", "999999999km", "1", "")])
    assert as_dict(delivery.success_rate(trips))[4] == 0.0
    assert 4 not in as_dict(orders.deliveries_per_runner(trips))
    speeds = {r.order_id: r.speed_km_per_hour for r in delivery.delivery_speed(trips).collect()}
    assert speeds[42] is None and speeds[43] == 59999999940.0
    assert {r.order_id for r in delivery.trips_unparsed(trips).collect()} == {42}
    assert delivery.delivery_report(lines, trips, seed.rating_submissions(spark)).count() == 5


def test_long_distances_keep_their_digits(spark):
    trips = seed.runner_orders(spark, [(51, 9, "2021-03-07 12:00:00", "1.00024995km", "1 minute", None),
                                       (52, 8, "2021-03-07 12:00:00", "1234567890123km", "60 minutes", None)])
    speeds = {r.order_id: r.speed_km_per_hour for r in delivery.delivery_speed(trips).collect()}
    assert speeds[51] == 60.01 and speeds[52] == 1234567890123.0
    short = seed.runner_orders(spark).limit(0).union(
        spark.createDataFrame([(51, 9, "2021-03-07 12:00:00", "0.0166666666 km", "1 minute", None)], seed.runner_orders(spark).schema))
    assert pricing.net_profit(seed.customer_orders(spark), short, seed.pizza_prices(spark)).first().runner_pay == 0


def test_scorecard_speed_leaves_out_trips_without_distance(spark):
    trips = seed.runner_orders(spark, [(51, 9, "2021-03-07 12:00:00", "0 km", "10 minutes", None),
                                       (52, 9, "2021-03-07 13:00:00", "10km", "10 minutes", None)])
    card = delivery.runner_scorecard(seed.runners(spark), trips, seed.rating_submissions(spark)).where("runner_id = 9").first()
    assert (card.delivered_orders, card.total_km, card.avg_speed) == (2, 10.0, 60.0)


def test_ratio_of_huge_sums(spark):
    from ordersight.functions.numeric import round_ratio
    # A customer with 100 billion lines of 10 km each.
    got = spark.range(1).select(round_ratio(F.lit(Decimal(10**18)), F.lit(Decimal(10**17)), 2)).first()[0]
    assert got == 10.0


def test_ingredient_lists(t):
    standard = as_dict(ingredients.standard_ingredients(t.recipes, t.names, t.toppings).select("pizza_name", "toppings"))
    assert standard["Smokehouse"] == "Ham, Onion Jam, Mozzarella, Chili"  # in recipe order
    assert rows(ingredients.top_extras(t.lines, t.toppings)) == [("Corn", 4)]
    assert rows(ingredients.top_exclusions(t.lines, t.toppings)) == [("Onion Jam", 3)]
    labels = Counter(r.toppings for r in ingredients.line_labels(t.lines, t.names, t.toppings).collect())
    assert sum(labels.values()) == 10
    assert labels["Smokehouse - Exclude Onion Jam"] == 1
    assert labels["Smokehouse - Exclude Onion Jam - Extra Corn"] == 2
    merged = ingredients.ingredient_lists(t.lines, t.recipes, t.toppings)
    assert merged.count() == 8
    assert merged.where("order_id = 33 and pizza_id = 1").collect()[0].ingredient == "Chili, 4xCorn, Ham, Mozzarella"
    per_line = ingredients.ingredient_lists_per_line(t.lines, t.recipes, t.names, t.toppings)
    assert per_line.count() == 10
    assert sorted(r.ingredient for r in per_line.where("order_id = 33").collect()) == [
        "Garden: basil, Mozzarella, Olives", "Smokehouse: Chili, 2xCorn, Ham, Mozzarella", "Smokehouse: Chili, 2xCorn, Ham, Mozzarella"]


def test_ingredient_usage(t):
    merged = as_dict(ingredients.ingredient_usage(t.lines, t.trips, t.recipes, t.toppings))
    assert merged == {"Ham": 5, "basil": 4, "Onion Jam": 1, "Olives": 3, "Mozzarella": 7, "Corn": 4, "Chili": 3, "Rocket": 1}
    per_line = as_dict(ingredients.ingredient_usage_per_line(t.lines, t.trips, t.recipes, t.toppings))
    assert per_line == {"Ham": 6, "basil": 5, "Onion Jam": 1, "Olives": 4, "Mozzarella": 9, "Corn": 4, "Chili": 4, "Rocket": 1}


def test_ingredient_edge_cases(spark):
    recipes, names, toppings = seed.pizza_recipes(spark), seed.pizza_names(spark), seed.pizza_toppings(spark)
    T = dt.datetime(2020, 2, 1, 12, 0, 0)
    # Made up for the test: a lone Smokehouse with a repeated extra, one that excludes and
    # adds the same topping, two with junk or unknown extras and one with a 19-digit id.
    lines = spark.createDataFrame(
        [(20, 1, 1, "", "1, 1", T), (21, 1, 1, "5", "5", T), (22, 1, 1, None, "abc", T), (23, 1, 1, None, "13", T),
         (24, 1, 1, None, "0000000000000000001, 99999999999999999999", T)],
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    )
    lists = as_dict(ingredients.ingredient_lists(lines, recipes, toppings).select("order_id", "ingredient"))
    assert "3xHam" in lists[20] and "2xHam" in lists[24]
    assert lists[21].count("Mozzarella") == 1
    assert lists[22] == lists[23] == "Chili, Ham, Mozzarella, Onion Jam"
    labels = as_dict(ingredients.line_labels(lines, names, toppings).select("order_id", "toppings"))
    assert labels[20] == labels[24] == "Smokehouse - Extra Ham"
    assert labels[22] == labels[23] == "Smokehouse"
    listed = pricing.extra_charges_listed(lines)
    assert {r.value: r.additional_cost for r in listed.where("order_id in (22, 23)").collect()} == {"abc": 0, "13": 0}
    charged = pricing.extra_charges_any(lines)
    assert {r.value: r.additional_cost for r in charged.where("order_id in (22, 23)").collect()} == {"abc": 1, "13": 1}


def test_pricing(t, spark):
    assert rows(pricing.revenue(t.lines, t.trips, t.prices)) == [(Decimal("91.00"),)]
    assert rows(pricing.revenue_with_extras(t.lines, t.trips, t.prices, t.toppings)) == [(Decimal("98.00"),)]
    # Ham costs 2.00, rocket nothing and the other extras 1.00.
    own = pricing.revenue_with_surcharges(t.lines, t.trips, t.prices, t.toppings, seed.topping_surcharges(spark))
    assert rows(own) == [(Decimal("99.00"),)]
    listed = pricing.extra_charges_listed(t.lines)
    assert listed.count() == 13 and sum(r.additional_cost for r in listed.collect()) == 8
    assert rows(pricing.net_profit(t.lines, t.trips, t.prices)) == [
        (Decimal("91.00"), Decimal("11.61"), Decimal("79.39"))]


def test_ratings(t):
    sample = as_dict(ratings.order_ratings_sample(t.trips).select("order_id", "rating"))
    assert sample == {31: 2, 32: 3, 33: 4, 34: 5, 36: 2}
    rated = {r.order_id: r.rating for r in ratings.order_ratings(t.submissions, t.trips).collect()}
    assert rated == {31: 4, 32: 5, 33: 3, 36: 1}  # order 34 has no valid rating
    report = {r.order_id: (r.wait_min, r.pizza_count)
              for r in delivery.delivery_report(t.lines, t.trips, t.submissions).collect()}
    assert report == {31: (12, 1), 32: (20, 2), 33: (10, 3), 34: (24, 1), 36: (20, 2)}


def test_empty_inputs(spark, t):
    lines = t.lines.limit(0)
    trips = t.trips.limit(0)
    assert rows(orders.items_ordered(lines)) == [(0,)]
    assert rows(orders.unique_orders(lines)) == [(0,)]
    assert rows(orders.unique_orders_approx(lines)) == [(0,)]
    assert rows(orders.fully_customised(lines, trips)) == [(0,)]
    assert rows(delivery.duration_spread(trips)) == [(None,)]
    assert rows(pricing.revenue(lines, trips, t.prices)) == [(None,)]
    assert orders.hourly_volume(lines).count() == 0


def test_fee_overrides(t):
    charged = pricing.revenue_with_extras(t.lines, t.trips, t.prices, t.toppings, fee_overrides={1: "2.00"})
    assert rows(charged) == [(Decimal("100.00"),)]
    priced = pricing.line_prices(t.lines, t.prices, t.toppings, fee_overrides={1: "2.00"})
    assert sorted(r.extras_charge for r in priced.where("order_id = 36").collect()) == [Decimal("0.00"), Decimal("3.00")]


def test_top_per_group_methods(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 2), ("a", 1), ("b", 5)], "k STRING, v INT")
    from ordersight.operators.ranking import top_per_group
    from pyspark.sql import functions as F
    order = [F.col("v").desc()]
    assert rows(top_per_group(df, ["k"], order, n=2, method="rank")) == [("a", 3), ("a", 3), ("b", 5)]
    assert rows(top_per_group(df, ["k"], order, n=2, method="dense_rank")) == [("a", 2), ("a", 3), ("a", 3), ("b", 5)]
    assert rows(top_per_group(df, ["k"], order, n=1, method="row_number")) == [("a", 3), ("b", 5)]
    assert rows(top_per_group(df, [], order, n=1)) == [("b", 5)]


def test_ordered_list(spark):
    from ordersight.operators.lists import ordered_list
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, "B"), (1, 3, "a"), (1, 4, "b"), (2, 1, None), (2, 2, "x")], "k INT, pos INT, name STRING")
    by_position = dict(ordered_list(df, ["k"], "name", ["pos"]).collect())
    assert by_position == {1: "B, b, a, b", 2: "x"}
    folded = df.withColumn("folded", F.lower("name"))
    by_name = dict(ordered_list(folded, ["k"], "name", ["folded", "name"], distinct=True).collect())
    assert by_name == {1: "a, B, b", 2: "x"}


def test_a_large_topping_table_is_no_limit(spark, t):
    # Made up for the test: 100,001 toppings, of which the lines use eight.
    many = t.toppings.unionByName(spark.range(100, 100_093).selectExpr("id AS topping_id", "concat('Topping ', id) AS topping_name"))
    labels = Counter(r.toppings for r in ingredients.line_labels(t.lines, t.names, many).collect())
    assert labels["Smokehouse - Exclude Onion Jam - Extra Corn"] == 2


def test_rating_quarantine(spark, t, scratch_dir):
    import os
    accepted = ratings.validate_submissions(t.submissions, t.trips, scratch_dir)
    assert accepted.count() == 5  # eight submissions, one exact repeat, two rejected
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert sorted((r.order_id, r.rating, r.reason) for r in quarantine.collect()) == [
        (34, 9, "bad_rating"), (35, 4, "not_delivered")]


def test_member_conversion(t):
    got = {r.customer_id: (r.first_visit, r.days_to_join, r.purchases_before_join)
           for r in loyalty.member_conversion(t.purchases, t.members).collect()}
    assert got == {"P": (D(2021, 1, 2), 4, 2), "Q": (D(2021, 1, 3), 9, 3)}
