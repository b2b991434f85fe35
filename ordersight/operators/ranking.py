"""Top rows with ties, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_max(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` (per ``by`` group), ties kept.

    Meant for aggregated inputs. Without ``by`` the maximum comes from a one-row
    aggregate that Spark computes once as a scalar subquery, so no window moves the
    rows to a single partition. With ``by`` a window over each group compares rows to
    the group's maximum; groups should already be reduced (e.g. counts per customer).
    """
    if not by:
        top = df.agg(F.max(value)).scalar()
        return df.where(F.col(value) == top)
    w = Window.partitionBy(*by)
    return df.withColumn("_top", F.max(value).over(w)).where(F.col(value) == F.col("_top")).drop("_top")


def keep_min(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the smallest ``value`` (per ``by`` group), ties kept."""
    if not by:
        low = df.agg(F.min(value)).scalar()
        return df.where(F.col(value) == low)
    w = Window.partitionBy(*by)
    return df.withColumn("_low", F.min(value).over(w)).where(F.col(value) == F.col("_low")).drop("_low")


def top_one(df: DataFrame, order: Sequence) -> DataFrame:
    """The single first row under ``order`` (a top-1 report; planned as a bounded top-k)."""
    return df.orderBy(*order).limit(1)


_RANKERS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence, n: int = 1, method: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``by`` group under ``order``.

    ``method`` is ``"rank"`` (ties share a place; all rows tied at the n-th place are
    kept), ``"dense_rank"`` (the n best distinct values) or ``"row_number"`` (exactly
    ``n`` rows; ties broken by ``order`` alone). Meant for reduced inputs such as counts
    per group; Spark limits each window partition to the top rows before the final
    sort. With an empty ``by`` the whole input is one group.
    """
    if method not in _RANKERS:
        raise ValueError(f"method must be one of {sorted(_RANKERS)}, not {method!r}")
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("_place", _RANKERS[method]().over(w)).where(F.col("_place") <= n).drop("_place")


def relative_to_anchor(df: DataFrame, by: Sequence[str], time: str, anchor: str, side: str,
                       nearest: bool = False) -> DataFrame:
    """Rows strictly before each entity's ``anchor`` (``side="before"``) or on and after
    it (``side="on_or_after"``); with ``nearest``, only the rows closest to the anchor
    on that side, ties kept.

    ``df`` carries both the row's ``time`` and its entity's ``anchor``. Rows without an
    anchor are dropped. The nearest rows come from a per-entity window, so pass reduced
    rows (e.g. distinct entity-day rows).
    """
    if side == "before":
        kept = df.where(F.col(time) < F.col(anchor))
        return keep_max(kept, time, by=by) if nearest else kept
    if side == "on_or_after":
        kept = df.where(F.col(time) >= F.col(anchor))
        return keep_min(kept, time, by=by) if nearest else kept
    raise ValueError(f"side must be 'before' or 'on_or_after', not {side!r}")
