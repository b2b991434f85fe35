"""Id-to-name dictionaries from reference tables.

Per-line outputs (labels, cleaned id arrays, ingredient strings) need a line's ids
checked and named without regrouping the line. The reference table is folded into one
map value by an uncorrelated scalar subquery: Spark runs it once and every task reads
the value, the same path a broadcast takes, and no shuffle or join touches the lines.
The map holds the whole table, so it suits reference lists such as a kitchen's toppings,
which do not grow with the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary(df: DataFrame, key: str, value: str) -> Column:
    """A ``map<key, value>`` column of ``df``'s rows (keys must be unique; NULL keys are left out)."""
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))
    return df.where(F.col(key).isNotNull()).agg(entries.alias("dictionary")).scalar()
