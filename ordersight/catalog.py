"""Every job by name, for the command line and for schedulers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans import (
    couriers,
    delivery,
    fairness,
    forecasts,
    ingredients,
    ledger,
    loyalty,
    orders,
    planning,
    pricing,
    promises,
    ratings,
    summaries,
    trends,
)
from ordersight.sources import loads
from ordersight.streaming import alerts, hourly
from ordersight.streaming import ratings as rating_stream

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Job name -> function of ``(spark, base_dir)``; names match the analyses."""
    modules = (loyalty, orders, delivery, ratings, ingredients, pricing, trends, planning, couriers, summaries, ledger, forecasts,
               promises, fairness, loads, hourly, rating_stream, alerts)
    found: dict[str, Job] = {}
    for module in modules:
        for attribute in dir(module):
            if attribute.endswith("_job") and callable(getattr(module, attribute)):
                found[attribute[: -len("_job")]] = getattr(module, attribute)
    return dict(sorted(found.items()))
