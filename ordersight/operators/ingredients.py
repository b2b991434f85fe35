"""What each pizza actually carries: recipe minus exclusions plus extras.

Two grains are offered. Per line, each line takes its own recipe copy and is worked
out inside its row. Per order and pizza type, an order's lines of one pizza share a
single recipe copy: every exclusion on any of those lines removes from it and every
extra on every line adds a unit. Exclusions never remove extras; ids that are not
ASCII digits naming a known topping drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import holds_value, id_list
from ordersight.operators.lists import explode_both_lists, sorted_quantity_list


def recipe_ids(recipes: DataFrame) -> DataFrame:
    """``pizza_id`` with ``recipe_ids``: the recipe's ids, each once, in recipe order."""
    return recipes.select("pizza_id", F.array_distinct(id_list("toppings")).alias("recipe_ids"))


def _quantities(ids: Column) -> Column:
    """``array<struct<topping_id, quantity>>``: each distinct id with its count in ``ids``."""
    return F.transform(
        F.array_distinct(ids),
        lambda i: F.struct(
            i.alias("topping_id"),
            F.size(F.filter(ids, lambda j: j == i)).cast("bigint").alias("quantity"),
        ),
    )


def recipe_items(recipes: DataFrame, known: Column) -> DataFrame:
    """Per pizza: known recipe ids (``recipe_ids``), and as ``recipe_items`` with quantity 1.

    Worked out once on the small recipe table, so a line without changes only looks
    its recipe up.
    """
    return (
        recipe_ids(recipes)
        .withColumn("_known", known)
        .select(
            "pizza_id",
            F.filter("recipe_ids", lambda i: F.map_contains_key(F.col("_known"), i)).alias("recipe_ids"),
        )
        .select(
            "pizza_id",
            "recipe_ids",
            F.transform("recipe_ids", lambda i: F.struct(i.alias("topping_id"), F.lit(1).cast("bigint").alias("quantity"))).alias("recipe_items"),
        )
    )


def recipe_labels(recipes: DataFrame, known: Column) -> DataFrame:
    """Per pizza: ``_plain``, its unchanged recipe spelled as a sorted name list."""
    return (
        recipe_items(recipes, known)
        .withColumn("_known", known)
        .select("pizza_id", sorted_quantity_list(named_items(F.col("recipe_items"), F.col("_known"))).alias("_plain"))
    )


def with_line_items(lines: DataFrame, recipes: DataFrame, known: Column) -> DataFrame:
    """Adds ``items``: ``array<struct<topping_id, quantity>>`` of what the line carries.

    ``known`` is a ``map<topping_id, topping_name>`` column; ids that are not keys of it
    are dropped. ``recipes`` should be a broadcast-size lookup. Also adds ``_changed``
    (the line has exclusion or extra text) and ``_known`` for callers; a line without
    changes takes its recipe's precomputed items, so only changed lines run lambdas.
    """
    joined = lines.join(recipe_items(recipes, known), "pizza_id", "left").withColumn("_known", known)
    empty_ids = F.array().cast("array<bigint>")
    recipe = F.coalesce(F.col("recipe_ids"), empty_ids)
    changed = holds_value("exclusions") | holds_value("extras")
    carried = F.concat(F.array_except(recipe, id_list("exclusions")), id_list("extras", F.col("_known")))
    with_carried = joined.withColumn("_changed", changed).withColumn(
        "_carried", F.when(F.col("_changed"), carried)
    )
    no_items = F.array().cast("array<struct<topping_id:bigint,quantity:bigint>>")
    items = F.when(F.col("_changed"), _quantities(F.col("_carried"))).otherwise(
        F.coalesce(F.col("recipe_items"), no_items)
    )
    return with_carried.withColumn("items", items).drop("_carried", "recipe_ids", "recipe_items")


def explode_items(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``items`` with ``keep`` columns, as column ``_item``.

    ``explode_outer`` plus a NULL filter: a plain ``explode`` makes the optimizer push a
    non-empty test on ``items`` below the projection that builds it, evaluating the
    whole array expression twice.
    """
    return df.select(*keep, F.explode_outer("items").alias("_item")).where(F.col("_item").isNotNull())


def named_items(items: Column, known: Column) -> Column:
    """``array<struct<name, quantity>>`` from ``items`` and a ``map<id, name>`` column."""
    return F.transform(
        items,
        lambda s: F.struct(F.try_element_at(known, s["topping_id"]).alias("name"), s["quantity"].alias("quantity")),
    )


def pair_items(lines: DataFrame, recipes: DataFrame, known: Column) -> DataFrame:
    """Per distinct (order_id, pizza_id) of lines with a pizza: ``items``, as in
    :func:`with_line_items`, for the pair's one shared recipe copy.

    Every exclusion on any line of the pair removes a recipe id; every extra on every
    line adds a unit. Built without gathering lines: one scan explodes both lists (a
    line with nothing listed still gives a row, so every pair appears), partial
    aggregation folds them per (order, pizza, topping), and each pair then holds at
    most one entry per distinct known id it mentions before the recipe arithmetic runs
    inside its row.
    """
    keys = ["order_id", "pizza_id"]
    lines = lines.where(F.col("pizza_id").isNotNull())
    # Exploding with keep_empty gives every line at least one row per list; rows whose
    # token is not an id fold into the pair's NULL-id group, which marks the pair.
    tokens = explode_both_lists(lines, keys, keep_empty=True)
    is_id = F.col("token_id").isNotNull()
    per_id = tokens.groupBy(*keys, F.col("token_id").alias("topping_id")).agg(
        F.count_if(is_id & (F.col("kind") == "extra")).alias("extra_qty"),
        F.coalesce(F.max(is_id & (F.col("kind") == "exclusion")), F.lit(False)).alias("excluded"),
    )
    entry = F.struct(F.col("topping_id"), F.col("extra_qty"), F.col("excluded"))
    named = F.coalesce(F.map_contains_key(F.col("_known"), F.col("topping_id")), F.lit(False))
    per_pair = per_id.withColumn("_known", known).withColumn("_named", named).groupBy(*keys).agg(
        F.collect_list(F.when(F.col("_named"), entry)).alias("_mentions")
    )
    joined = per_pair.join(recipe_items(recipes, known), "pizza_id", "left").withColumn("_known", known)
    mentions = F.col("_mentions")
    excluded_ids = F.transform(F.filter(mentions, lambda m: m["excluded"]), lambda m: m["topping_id"])
    base = F.array_except(F.coalesce(F.col("recipe_ids"), F.array().cast("array<bigint>")), excluded_ids)
    extra_map = F.map_from_entries(
        F.transform(
            F.filter(mentions, lambda m: m["extra_qty"] > 0),
            lambda m: F.struct(m["topping_id"], m["extra_qty"]),
        )
    )
    mentioned_any = F.size(mentions) > 0
    with_parts = joined.select(
        *keys, "_known", "recipe_items", mentioned_any.alias("_changed"),
        F.when(mentioned_any, base).alias("_base"), F.when(mentioned_any, extra_map).alias("_extra"),
    )
    items = F.transform(
        F.array_distinct(F.concat(F.col("_base"), F.map_keys(F.col("_extra")))),
        lambda i: F.struct(
            i.alias("topping_id"),
            (
                F.when(F.array_contains(F.col("_base"), i), F.lit(1)).otherwise(F.lit(0))
                + F.coalesce(F.try_element_at(F.col("_extra"), i), F.lit(0))
            ).cast("bigint").alias("quantity"),
        ),
    )
    no_items = F.array().cast("array<struct<topping_id:bigint,quantity:bigint>>")
    chosen = F.when(F.col("_changed"), items).otherwise(F.coalesce(F.col("recipe_items"), no_items))
    return with_parts.select(*keys, "_known", "_changed", chosen.alias("items"))
