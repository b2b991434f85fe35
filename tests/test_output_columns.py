"""Every job's output columns: names and types are part of each analysis's interface."""

import importlib

import pytest

# Job (module, function) and the columns it returns, in order.
SCHEMAS = [
    ("ordersight.plans.loyalty", "member_conversion_job",
     "customer_id string, join_date date, first_visit date, days_to_join int, purchases_before_join bigint"),
    ("ordersight.plans.loyalty", "sales_enriched_job",
     "customer_id string, order_date date, product_id bigint, product_name string, price int, join_date date"),
    ("ordersight.plans.loyalty", "customer_spend_job",
     "customer_id string, total_spent bigint"),
    ("ordersight.plans.loyalty", "visit_days_job",
     "customer_id string, days_visited bigint"),
    ("ordersight.plans.loyalty", "first_purchases_job",
     "customer_id string, product_name string"),
    ("ordersight.plans.loyalty", "best_seller_job",
     "product_name string, times_ordered bigint"),
    ("ordersight.plans.loyalty", "best_sellers_with_ties_job",
     "product_name string, times_ordered bigint"),
    ("ordersight.plans.loyalty", "customer_favourites_job",
     "customer_id string, product_name string, times_ordered bigint"),
    ("ordersight.plans.loyalty", "first_member_purchases_job",
     "customer_id string, order_date date, product_name string"),
    ("ordersight.plans.loyalty", "pre_member_products_job",
     "customer_id string, product_name string"),
    ("ordersight.plans.loyalty", "pre_member_products_latest_job",
     "customer_id string, order_date date, product_name string"),
    ("ordersight.plans.loyalty", "pre_member_spend_job",
     "customer_id string, total_items bigint, spend bigint"),
    ("ordersight.plans.loyalty", "sale_points_job",
     "customer_id string, order_date date, product_id bigint, points bigint"),
    ("ordersight.plans.loyalty", "loyalty_points_job",
     "customer_id string, total_points bigint"),
    ("ordersight.plans.loyalty", "promo_points_job",
     "customer_id string, total_points bigint"),
    ("ordersight.plans.loyalty", "promo_points_first_week_job",
     "customer_id string, total_points bigint"),
    ("ordersight.plans.loyalty", "customer_loyalty_profile_job",
     "customer_id string, is_member boolean, join_date date, total_spent bigint, days_visited bigint, total_points bigint, first_visit date, last_visit date"),
    ("ordersight.plans.orders", "items_ordered_job",
     "total_pizza_ordered bigint"),
    ("ordersight.plans.orders", "unique_orders_job",
     "total_unique_orders bigint"),
    ("ordersight.plans.orders", "unique_orders_approx_job",
     "total_unique_orders bigint"),
    ("ordersight.plans.orders", "deliveries_per_runner_job",
     "runner_id bigint, successful_orders bigint"),
    ("ordersight.plans.orders", "delivered_per_product_job",
     "pizza_name string, delivered bigint"),
    ("ordersight.plans.orders", "customer_product_mix_job",
     "customer_id bigint, pizza_name string, ordered bigint"),
    ("ordersight.plans.orders", "customer_product_mix_all_job",
     "customer_id bigint, pizza_name string, ordered bigint"),
    ("ordersight.plans.orders", "largest_deliveries_job",
     "order_id bigint, delivered bigint"),
    ("ordersight.plans.orders", "change_counts_job",
     "customer_id bigint, changes bigint, no_changes bigint"),
    ("ordersight.plans.orders", "fully_customised_job",
     "delivered_with_exclusions_and_extras bigint"),
    ("ordersight.plans.orders", "hourly_volume_job",
     "hour_of_day int, volume_ordered_pizza bigint"),
    ("ordersight.plans.orders", "weekday_volume_job",
     "day_of_week string, volume_ordered_pizza bigint"),
    ("ordersight.plans.orders", "weekday_order_volume_job",
     "day_of_week string, volume_orders bigint"),
    ("ordersight.plans.orders", "daily_order_kpis_job",
     "order_date date, orders bigint, pizzas bigint, delivered_orders bigint, delivered_revenue decimal(22,2)"),
    ("ordersight.plans.orders", "pizza_sales_summary_job",
     "pizza_id bigint, pizza_name string, lines_ordered bigint, lines_delivered bigint, delivered_revenue decimal(22,2)"),
    ("ordersight.plans.delivery", "weekly_signups_job",
     "week date, runners_signed_up bigint"),
    ("ordersight.plans.delivery", "weekly_signups_anchored_job",
     "week date, runners_signed_up bigint"),
    ("ordersight.plans.delivery", "pickup_wait_job",
     "runner_id bigint, avg_time double"),
    ("ordersight.plans.delivery", "pickup_wait_per_order_job",
     "runner_id bigint, avg_time double"),
    ("ordersight.plans.delivery", "pickup_wait_elapsed_job",
     "runner_id bigint, avg_time double"),
    ("ordersight.plans.delivery", "prep_time_by_size_job",
     "pizza_nums bigint, avg_time double"),
    ("ordersight.plans.delivery", "customer_distance_job",
     "customer_id bigint, avg_distance double"),
    ("ordersight.plans.delivery", "customer_distance_per_order_job",
     "customer_id bigint, avg_distance double"),
    ("ordersight.plans.delivery", "duration_spread_job",
     "delivery_time_difference int"),
    ("ordersight.plans.delivery", "delivery_speed_job",
     "runner_id bigint, order_id bigint, speed_km_per_hour double"),
    ("ordersight.plans.delivery", "success_rate_job",
     "runner_id bigint, success_delivery_percentage double"),
    ("ordersight.plans.delivery", "trips_clean_job",
     "order_id bigint, runner_id bigint, delivered boolean, pickup_ts timestamp_ntz, distance_km double, duration_min int, cancellation string"),
    ("ordersight.plans.delivery", "trips_unparsed_job",
     "order_id bigint, runner_id bigint, distance string, duration string"),
    ("ordersight.plans.delivery", "delivery_report_job",
     "customer_id bigint, order_id bigint, runner_id bigint, rating int, order_time timestamp_ntz, pickup_time timestamp_ntz, wait_min bigint, duration_min int, speed_km_per_hour double, pizza_count bigint"),
    ("ordersight.plans.delivery", "runner_scorecard_job",
     "runner_id bigint, registration_date date, assigned_orders bigint, delivered_orders bigint, success_pct double, total_km double, avg_speed double, avg_rating double, pay double"),
    ("ordersight.plans.ratings", "order_ratings_job",
     "order_id bigint, runner_id bigint, rating int, rated_at timestamp_ntz"),
    ("ordersight.plans.ratings", "order_ratings_sample_job",
     "order_id bigint, runner_id bigint, rating int"),
    ("ordersight.plans.ratings", "rating_submissions_validate_job",
     "order_id bigint, rating int, rated_at timestamp_ntz"),
    ("ordersight.plans.ingredients", "standard_ingredients_job",
     "pizza_id bigint, pizza_name string, toppings string"),
    ("ordersight.plans.ingredients", "top_extras_job",
     "topping_name string, count_of_toppings_extra bigint"),
    ("ordersight.plans.ingredients", "top_exclusions_job",
     "topping_name string, count_of_toppings_exclusion bigint"),
    ("ordersight.plans.ingredients", "line_labels_job",
     "order_id bigint, pizza_name string, toppings string"),
    ("ordersight.plans.ingredients", "line_ingredients_job",
     "order_id bigint, pizza_id bigint, topping_name string, quantity bigint"),
    ("ordersight.plans.ingredients", "ingredient_lists_job",
     "order_id bigint, pizza_id bigint, ingredient string"),
    ("ordersight.plans.ingredients", "ingredient_lists_per_line_job",
     "order_id bigint, pizza_id bigint, ingredient string"),
    ("ordersight.plans.ingredients", "ingredient_usage_job",
     "topping_name string, ingredient_count bigint"),
    ("ordersight.plans.ingredients", "ingredient_usage_per_line_job",
     "topping_name string, ingredient_count bigint"),
    ("ordersight.plans.ingredients", "topping_tokens_job",
     "order_id bigint, pizza_id bigint, kind string, position int, token string, topping_id bigint, topping_name string"),
    ("ordersight.plans.ingredients", "order_lines_bad_tokens_job",
     "kind string, token string, occurrences bigint"),
    ("ordersight.plans.ingredients", "order_lines_clean_job",
     "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz, exclusion_ids array<bigint>, extra_ids array<bigint>"),
    ("ordersight.plans.pricing", "revenue_job",
     "earnings decimal(22,2)"),
    ("ordersight.plans.pricing", "revenue_with_extras_job",
     "earnings decimal(22,2)"),
    ("ordersight.plans.pricing", "revenue_with_extras_overrides_job",
     "earnings decimal(22,2)"),
    ("ordersight.plans.pricing", "extra_charges_listed_job",
     "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz, position int, value string, additional_cost int"),
    ("ordersight.plans.pricing", "extra_charges_any_job",
     "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz, position int, value string, additional_cost int"),
    ("ordersight.plans.pricing", "line_prices_job",
     "order_id bigint, pizza_id bigint, base_price decimal(12,2), extras_charge decimal(12,2), line_total decimal(13,2)"),
    ("ordersight.plans.pricing", "net_profit_job",
     "revenue decimal(22,2), runner_pay decimal(22,2), profit decimal(23,2)"),
    ("ordersight.sources.loads", "loyalty_tables_load_job",
     "table_name string, rows bigint"),
    ("ordersight.sources.loads", "delivery_tables_load_job",
     "table_name string, rows bigint"),
    ("ordersight.sources.loads", "order_lines_append_job",
     "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"),
    ("ordersight.streaming.hourly", "hourly_volume_stream_job",
     "window_start timestamp_ntz, window_end timestamp_ntz, lines bigint"),
    ("ordersight.streaming.ratings", "rating_stream_latest_job",
     "order_id bigint, rating int, rated_at timestamp_ntz"),
    ("ordersight.plans.trends", "runner_weekly_performance_job",
     "runner_id bigint, week_start date, assigned_orders bigint, delivered_orders bigint, cancelled_orders bigint, avg_wait_min double, avg_speed_km_per_hour double"),
    ("ordersight.plans.trends", "customer_order_gaps_job",
     "customer_id bigint, order_days bigint, avg_gap_days double, longest_gap_days int"),
    ("ordersight.plans.trends", "cancellation_summary_job",
     "week_start date, reason string, cancelled_orders bigint"),
    ("ordersight.plans.trends", "monthly_unique_orders_approx_job",
     "month date, unique_orders bigint"),
    ("ordersight.plans.loyalty", "loyalty_scheme_comparison_job",
     "scheme string, customer_id string, total_points bigint"),
    ("ordersight.plans.planning", "customer_retention_cohorts_job",
     "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention double"),
    ("ordersight.plans.planning", "products_bought_together_job",
     "product_id_a bigint, product_id_b bigint, product_a string, product_b string, visits_together bigint, lift double"),
    ("ordersight.plans.planning", "courier_staffing_profile_job",
     "weekday_number int, day_of_week string, hour_of_day int, pickups bigint, peak_trips bigint, peak_time timestamp_ntz"),
    ("ordersight.plans.planning", "orphan_references_job",
     "source string, target string, missing_id bigint, occurrences bigint"),
    ("ordersight.plans.planning", "order_ledger_build_job",
     "order_id bigint, customer_id bigint, order_time timestamp_ntz, runner_id bigint, outcome string, pizzas bigint, "
     "sales decimal(22,2), courier_pay decimal(22,2), margin decimal(23,2)"),
    ("ordersight.plans.planning", "daily_order_sketches_store_job",
     "order_date date, day_orders double, week_orders double"),
    ("ordersight.plans.ledger", "order_ledger_correct_job",
     "order_id bigint, customer_id bigint, order_time timestamp_ntz, runner_id bigint, outcome string, pizzas bigint, "
     "sales decimal(22,2), courier_pay decimal(22,2), margin decimal(23,2)"),
    ("ordersight.plans.couriers", "rating_training_rows_job",
     "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, rating int, trips_before bigint, ratings_before bigint, "
     "mean_rating_before double, last_rating_before int"),
    ("ordersight.plans.couriers", "courier_shifts_job",
     "runner_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, trips bigint, busy_seconds bigint, shared_trips bigint"),
    ("ordersight.plans.summaries", "delivery_service_levels_job",
     "order_month date, hour_of_day int, deliveries bigint, median_min bigint, p90_min bigint, p99_min bigint"),
    ("ordersight.plans.summaries", "customer_rfm_scores_job",
     "customer_id string, last_visit date, visits bigint, spend bigint, recency_score int, frequency_score int, spend_score int"),
    ("ordersight.plans.summaries", "sales_cube_job",
     "order_month date, weekday_number int, pizza_id bigint, all_pizzas boolean, pizzas bigint, orders bigint, customers bigint, sales decimal(22,2)"),
    ("ordersight.plans.summaries", "order_lines_reconcile_job",
     "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz, stored_lines bigint, resent_lines bigint"),
    ("ordersight.plans.forecasts", "topping_demand_forecast_job",
     "week_start date, topping_id bigint, topping_name string, forecast double, actual bigint"),
    ("ordersight.plans.promises", "arrival_time_promises_job",
     "order_id bigint, order_time timestamp_ntz, expected_min double, promised_min double, actual_min bigint"),
    ("ordersight.plans.fairness", "fair_courier_ratings_job",
     "runner_id bigint, rated_orders bigint, mean_rating double, fair_rating double"),
    ("ordersight.streaming.alerts", "stuck_order_alerts_job",
     "order_id bigint, placed_at timestamp_ntz, due_at timestamp_ntz, runner_id bigint, closed_at timestamp_ntz"),
]


@pytest.mark.parametrize("module,function,columns", SCHEMAS, ids=[s[1] for s in SCHEMAS])
def test_output_columns(spark, sf001, module, function, columns):
    job = getattr(importlib.import_module(module), function)
    df = job(spark, sf001)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == columns
