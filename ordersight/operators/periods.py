"""Counts by hour, weekday or week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import clock_minutes_between, elapsed_minutes_between


def count_by_period(df: DataFrame, period: Column, name: str, value: str | None = None,
                    distinct: bool = False, alias: str = "count") -> DataFrame:
    """Rows (or distinct ``value``s) per period; periods without rows are absent.

    A distinct count first reduces to distinct (period, value) pairs, so a period with
    many rows per value is folded before the per-period shuffle.
    """
    keyed = df.select(period.alias(name), *([F.col(value)] if value else []))
    if distinct:
        return (
            keyed.where(F.col(value).isNotNull())
            .distinct()
            .groupBy(name)
            .agg(F.count(F.lit(1)).alias(alias))
        )
    counted = F.count(value) if value else F.count(F.lit(1))
    return keyed.groupBy(name).agg(counted.alias(alias))


def with_minutes_between(df: DataFrame, start: str, end: str, mode: str = "clock", alias: str = "minutes") -> DataFrame:
    """Adds the wait from ``start`` to ``end`` in minutes as ``alias``.

    ``mode="clock"`` counts minute boundaries crossed (both times truncated to the
    minute); ``mode="elapsed"`` counts whole elapsed minutes (seconds / 60, rounded
    down). Both work on zoneless timestamps without consulting the session time zone.
    """
    if mode == "clock":
        return df.withColumn(alias, clock_minutes_between(start, end))
    if mode == "elapsed":
        return df.withColumn(alias, elapsed_minutes_between(start, end))
    raise ValueError(f"mode must be 'clock' or 'elapsed', not {mode!r}")
