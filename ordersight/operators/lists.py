"""Id lists held in text: explosion into rows, and ordered name lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import ascii_id, holds_value


def explode_tokens(df: DataFrame, text: str, keep: Sequence[str], keep_empty: bool = False) -> DataFrame:
    """One row per comma-separated token of ``text`` with its 1-based ``position``.

    Rows carry ``keep`` columns plus ``position`` (int), ``token`` (trimmed) and ``token_id``
    (the token as a bigint when it is ASCII digits, else NULL). Text that is NULL, ``''``
    or ``'null'`` gives no row, or with ``keep_empty`` one row with NULL position and token.
    Empty tokens (from ``'4,'`` or ``', 6'``) are rows of their own.
    """
    parts = F.when(holds_value(text), F.split(F.col(text), ",", -1))
    if keep_empty:
        exploded = df.select(*keep, F.posexplode_outer(parts).alias("_pos", "_raw"))
    else:
        exploded = df.select(*keep, F.posexplode(parts).alias("_pos", "_raw"))
    token = F.trim(F.col("_raw"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        token.alias("token"),
        ascii_id(token).alias("token_id"),
    )


def name_sort_key(name: Column) -> Column:
    """Sort key for names: lower-cased first, then the name itself in code-point order."""
    return F.struct(F.lower(name).alias("folded"), name.alias("name"))


def sorted_distinct_names(names: Column) -> Column:
    """Distinct non-NULL names of an array, sorted by lower-cased name then by name."""
    keyed = F.transform(F.array_distinct(F.filter(names, lambda n: n.isNotNull())), name_sort_key)
    return F.transform(F.array_sort(keyed), lambda s: s["name"])


def quantity_label(name: Column, quantity: Column) -> Column:
    """``name``, or ``'<n>x<name>'`` when the quantity is above one."""
    return F.when(quantity > 1, F.concat(quantity.cast("string"), F.lit("x"), name)).otherwise(name)


def sorted_quantity_list(items: Column, sep: str = ", ") -> Column:
    """Join an array of ``struct(name, quantity)`` into ``'2xBacon, Beef'`` order.

    Items sort by lower-cased name, then by name; each becomes its quantity label.
    An empty array gives ``''``.
    """
    keyed = F.transform(
        items,
        lambda s: F.struct(F.lower(s["name"]).alias("folded"), s["name"].alias("name"), s["quantity"].alias("quantity")),
    )
    labels = F.transform(F.array_sort(keyed), lambda s: quantity_label(s["name"], s["quantity"]))
    return F.array_join(labels, sep)


def explode_both_lists(df: DataFrame, keep: Sequence[str], keep_empty: bool = False) -> DataFrame:
    """:func:`explode_tokens` over exclusions and extras at once, with ``kind``.

    ``kind`` is 'exclusion' or 'extra'. Both lists come from one scan of ``df``: each
    row is first split into its two (kind, text) pairs.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("exclusion").alias("kind"), F.col("exclusions").alias("text")),
            F.struct(F.lit("extra").alias("kind"), F.col("extras").alias("text")),
        )
    )
    by_kind = df.select(*keep, pairs.alias("_pair")).select(*keep, "_pair.kind", "_pair.text")
    return explode_tokens(by_kind, "text", [*keep, "kind"], keep_empty=keep_empty)


def ordered_list(df: DataFrame, by: Sequence[str], value: str, order: Sequence[str],
                 distinct: bool = False, sep: str = ", ", alias: str = "listed") -> DataFrame:
    """One delimited string per ``by`` group: non-NULL ``value``s sorted by ``order``.

    ``order`` names columns compared in turn (e.g. a position, or a folded name then
    the name). With ``distinct`` each value appears once (its first place under the
    order). Meant for groups of bounded size, such as one recipe's toppings; reduce
    larger groups first.
    """
    entry = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    gathered = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.array_sort(F.collect_list(entry)).alias("_items"))
    values = F.transform(F.col("_items"), lambda s: s["_v"])
    if distinct:
        values = F.array_distinct(values)
    return gathered.select(*by, F.array_join(values, sep).alias(alias))
