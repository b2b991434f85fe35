"""Running totals and maxima over long histories, cut into pieces such as days.

A window over everything that one courier ever did would put a busy courier's history into a
single task. Here each piece is summed up by itself, the sums of earlier pieces are carried
over, and only those few rows per key are read in one go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def so_far(rows: DataFrame, by: Sequence[str], order: str, piece: Column, totals: dict[str, str] | None = None,
           latest: dict[str, str] | None = None, inclusive: bool = False) -> DataFrame:
    """``rows`` with sums (``totals``) and maxima (``latest``) over each key's rows that come before.

    Both map a new column to the one it is taken from. Rows are unique in ``by`` and
    ``order``; ``piece`` grows with ``order`` and is never NULL. With ``inclusive`` a row counts
    itself, too. Sums start at 0 and maxima at NULL; a maximum skips NULL.
    """
    sources = {**{name: (F.sum, column) for name, column in (totals or {}).items()},
               **{name: (F.max, column) for name, column in (latest or {}).items()}}
    rows = rows.withColumn("_piece", piece)
    earlier = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*by, "_piece").agg(*[fold(column).alias(f"_{name}") for name, (fold, column) in sources.items()]).select(
        *by, "_piece", *[fold(f"_{name}").over(earlier).alias(f"_{name}") for name, (fold, _) in sources.items()])
    within = Window.partitionBy(*by, "_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = rows.select("*", *[fold(column).over(within).alias(name) for name, (fold, column) in sources.items()]).join(pieces, [*by, "_piece"])
    whole = {name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) if fold is F.sum else F.greatest(name, f"_{name}")
             for name, (fold, _) in sources.items()}
    return joined.withColumns(whole).drop("_piece", *[f"_{name}" for name in sources])
