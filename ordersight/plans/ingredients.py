"""Ingredient analyses: recipes, extras, exclusions, labels and ingredient totals.

Id lists are comma-separated text. A token (trimmed of blanks) is a topping id only
when it is ASCII digits naming a row of ``pizza_toppings``; anything else ('abc',
full-width digits, unknown ids, empty tokens, '', 'null', NULL) names nothing, and a
repeated id counts each time.

Scale notes: per-line outputs are worked out inside each line's row, with topping
names from a dictionary value built once from the fixed-size topping table, so lines
are never regrouped. Totals first fold lines with equal text (partial aggregation
makes a hot order or a heap of identical lines one row per partition), then explode
the few distinct texts. The per-order grain never gathers an order's lines into one
list: mentions of each id are folded per (order, pizza, topping) first, so a pair
carries at most one entry per id it mentions (see
:func:`ordersight.operators.ingredients.pair_items`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import holds_value, id_list
from ordersight.operators.cleaning import clean_order_lines, lines_of_delivered
from ordersight.operators.dealing import dealt_by
from ordersight.operators.ingredients import (
    explode_items,
    named_items,
    pair_items,
    recipe_labels,
    with_line_items,
)
from ordersight.operators.lists import (
    explode_both_lists,
    explode_tokens,
    sorted_distinct_names,
    sorted_quantity_list,
)
from ordersight.operators.lookups import dictionary
from ordersight.operators.ranking import keep_max
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables


def topping_names(toppings: DataFrame):
    """``map<topping_id, topping_name>`` of the topping table, as one broadcast value."""
    return dictionary(toppings, "topping_id", "topping_name")


def standard_ingredients(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each recipe spelled out as topping names in recipe order; unknown ids skipped."""
    known = topping_names(toppings)
    spelled = F.array_join(
        F.filter(F.transform(id_list("toppings"), lambda i: F.try_element_at(F.col("_known"), i)),
                 lambda n: n.isNotNull()),
        ", ",
    )
    return (
        recipes.join(names, "pizza_id", "left")
        .withColumn("_known", known)
        .select("pizza_id", "pizza_name", spelled.alias("toppings"))
    )


def _top_list_ids(lines: DataFrame, toppings: DataFrame, column: str, alias: str) -> DataFrame:
    texts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("_copies"))
    counts = (
        explode_tokens(texts, column, ["_copies"])
        .join(toppings, F.col("token_id") == F.col("topping_id"))
        .groupBy("topping_name")
        .agg(F.sum("_copies").cast("bigint").alias(alias))
    )
    return keep_max(counts, alias)


def top_extras(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most added toppings over all lines, cancelled or not, ties kept."""
    return _top_list_ids(lines, toppings, "extras", "count_of_toppings_extra")


def top_exclusions(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most removed toppings over all lines, cancelled or not, ties kept."""
    return _top_list_ids(lines, toppings, "exclusions", "count_of_toppings_exclusion")


def line_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One label per line: ``Name[ - Exclude a, b][ - Extra c, d]``.

    Each list holds distinct known topping names sorted by lower-cased name, then by
    name. NULL when the pizza has no name.
    """
    known = topping_names(toppings)

    def names_of(column: str):
        named = sorted_distinct_names(
            F.transform(id_list(column, F.col("_known")), lambda i: F.try_element_at(F.col("_known"), i))
        )
        return F.when(holds_value(column), named).otherwise(F.array().cast("array<string>"))

    def part(prefix: str, listed):
        return F.when(F.size(listed) > 0, F.concat(F.lit(prefix), F.array_join(listed, ", "))).otherwise(F.lit(""))

    labelled = lines.join(names, "pizza_id", "left").withColumn("_known", known)
    label = F.concat(
        F.col("pizza_name"),
        part(" - Exclude ", names_of("exclusions")),
        part(" - Extra ", names_of("extras")),
    )
    return labelled.select("order_id", "pizza_name", label.alias("toppings"))


def line_ingredients(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per line, each topping it carries with its quantity (recipe - exclusions + extras)."""
    known = topping_names(toppings)
    items = with_line_items(lines.where(F.col("pizza_id").isNotNull()), recipes, known)
    return explode_items(items, ["order_id", "pizza_id", "_known"]).select(
        "order_id",
        "pizza_id",
        F.try_element_at(F.col("_known"), F.col("_item.topping_id")).alias("topping_name"),
        F.col("_item.quantity").alias("quantity"),
    )


def ingredient_lists_per_line(lines: DataFrame, recipes: DataFrame, names: DataFrame,
                              toppings: DataFrame) -> DataFrame:
    """Per line: ``Name: 2xBacon, Beef, ...`` with quantities; NULL when the pizza has no name.

    A line without changes takes its recipe's list, spelled once per recipe on the
    small recipe table.
    """
    known = topping_names(toppings)
    recipe_lists = recipe_labels(recipes, known)
    items = with_line_items(lines.where(F.col("pizza_id").isNotNull()), recipes, known)
    listed = F.when(
        F.col("_changed"), sorted_quantity_list(named_items(F.col("items"), F.col("_known")))
    ).otherwise(F.coalesce(F.col("_plain"), F.lit("")))
    return (
        items.join(names, "pizza_id", "left")
        .join(recipe_lists, "pizza_id", "left")
        .select("order_id", "pizza_id", F.concat(F.col("pizza_name"), F.lit(": "), listed).alias("ingredient"))
    )


def ingredient_lists(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per distinct (order, pizza): the merged ingredient list with quantities.

    An order's lines of one pizza share one recipe copy: any exclusion removes from it
    and every extra adds a unit. NULL when nothing remains. See
    :func:`ordersight.operators.ingredients.pair_items` for how no group of lines is
    ever gathered. Lines are dealt out by pair before they are folded: folding them where
    they are read would hold nearly every pair of a file's part in one task.
    """
    known = topping_names(toppings)
    items = pair_items(dealt_by(lines, "order_id", "pizza_id"), recipes, known).join(recipe_labels(recipes, known), "pizza_id", "left")
    listed = F.when(F.col("_changed"), sorted_quantity_list(named_items(F.col("items"), F.col("_known")))).otherwise(
        F.col("_plain")
    )
    return items.select(
        "order_id", "pizza_id", F.when(F.size("items") > 0, listed).alias("ingredient")
    )


def ingredient_usage(lines: DataFrame, runner_orders: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Total quantity per topping over delivered orders, merging an order's pizzas of one type."""
    known = topping_names(toppings)
    items = pair_items(lines_of_delivered(lines, dealt_by(runner_orders, "order_id")), recipes, known)
    return (
        explode_items(items, ["_known"])
        .groupBy(F.try_element_at(F.col("_known"), F.col("_item.topping_id")).alias("topping_name"))
        .agg(F.sum("_item.quantity").cast("bigint").alias("ingredient_count"))
        .where(F.col("ingredient_count") > 0)
    )


def ingredient_usage_per_line(lines: DataFrame, runner_orders: DataFrame, recipes: DataFrame,
                              toppings: DataFrame) -> DataFrame:
    """Total quantity per topping over delivered pizzas, each pizza counted separately.

    Delivered lines fold by (pizza, exclusions, extras) first; each distinct line text
    is worked out once and weighted by how many lines carry it.
    """
    known = topping_names(toppings)
    delivered = lines_of_delivered(lines.where(F.col("pizza_id").isNotNull()), runner_orders)
    texts = delivered.groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("_copies"))
    items = with_line_items(texts, recipes, known)
    return (
        explode_items(items, ["_copies", "_known"])
        .groupBy(F.try_element_at(F.col("_known"), F.col("_item.topping_id")).alias("topping_name"))
        .agg(F.sum(F.col("_item.quantity") * F.col("_copies")).cast("bigint").alias("ingredient_count"))
        .where(F.col("ingredient_count") > 0)
    )


def topping_tokens(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per token of every line's exclusions and extras, with position, id and name."""
    tokens = explode_both_lists(lines, ["order_id", "pizza_id"])
    return tokens.join(toppings, F.col("token_id") == F.col("topping_id"), "left").select(
        "order_id",
        "pizza_id",
        "kind",
        "position",
        "token",
        F.col("token_id").alias("topping_id"),
        "topping_name",
    )


def order_lines_bad_tokens(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Tokens that name no topping (empty, not ASCII digits or unknown), with occurrences."""
    texts = (
        lines.select(F.col("exclusions"), F.col("extras"))
        .groupBy("exclusions", "extras")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    tokens = explode_both_lists(texts, ["_copies"])
    known = toppings.select(F.col("topping_id").alias("_known_id"))
    return (
        tokens.join(known, F.col("token_id") == F.col("_known_id"), "left")
        .where(F.col("_known_id").isNull())
        .groupBy("kind", "token")
        .agg(F.sum("_copies").cast("bigint").alias("occurrences"))
    )


def order_lines_clean(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Cleaned order lines (see :func:`ordersight.operators.cleaning.clean_order_lines`)."""
    return clean_order_lines(lines, topping_names(toppings))


# Jobs

def standard_ingredients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return standard_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def top_extras_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_extras(t.customer_orders, t.pizza_toppings)


def top_exclusions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_exclusions(t.customer_orders, t.pizza_toppings)


def line_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return line_labels(t.customer_orders, t.pizza_names, t.pizza_toppings)


def line_ingredients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return line_ingredients(t.customer_orders, t.pizza_recipes, t.pizza_toppings)


def ingredient_lists_per_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingredient_lists_per_line(t.customer_orders, t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def ingredient_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingredient_lists(t.customer_orders, t.pizza_recipes, t.pizza_toppings)


def ingredient_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingredient_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def ingredient_usage_per_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingredient_usage_per_line(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def topping_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return topping_tokens(t.customer_orders, t.pizza_toppings)


def order_lines_bad_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return order_lines_bad_tokens(t.customer_orders, t.pizza_toppings)


def order_lines_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned order lines and return them as stored."""
    t = Tables(spark, base_dir)
    path = output_dir(spark, "order_lines_clean", base_dir)
    replace_table(order_lines_clean(t.customer_orders, t.pizza_toppings), path)
    return read_stored(spark, path)
