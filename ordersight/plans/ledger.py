"""Merging corrected trips into the stored order ledger.

The ledger is stored by month of order. A merge works out the corrected orders anew, reads only
the months that hold one and writes these months again; all others stay as they are. Rows are
replaced by whole new ones, so applying the same corrections again changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.plans.planning import order_ledger
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import Tables

# Orders without lines have no time and so no month.
MONTH, NO_MONTH = "order_month", "none"
TRIP_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")


def _by_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(MONTH, F.coalesce(F.date_format("order_time", "yyyy-MM"), F.lit(NO_MONTH)))


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Replace the whole ledger (``static``) or only the months that ``rows`` have (``dynamic``)."""
    rows.repartition(MONTH, F.pmod(F.xxhash64("order_id"), F.lit(8))).write.mode("overwrite").option(
        "partitionOverwriteMode", mode).partitionBy(MONTH).parquet(path)


def store_ledger(ledger: DataFrame, path: str) -> None:
    """Store a ledger by month, replacing an earlier one."""
    _write(_by_month(ledger), path, "static")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).drop(MONTH)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The last correction of each order as a trip row, NULLs included."""
    rest = [c for c in TRIP_COLUMNS if c != "order_id"]
    last = corrections.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct("correction_id", *rest)).alias("last"))
    return last.select("order_id", *[f"last.{c}" for c in rest])


def merge_corrections(path: str, lines: DataFrame, prices: DataFrame, corrections: DataFrame) -> list[str]:
    """Merge corrected trips into the ledger at ``path``; returns the months written again.

    The new months are complete in ``<path>-merged`` before any folder of the ledger is
    replaced. If the merge stops while folders are replaced, build the ledger again first.
    """
    spark = lines.sparkSession
    trips = latest_corrections(corrections)
    changed_path, merged_path = f"{path}-changed", f"{path}-merged"
    # An order's lines alone settle its month, so a correction never moves it to another.
    replace_table(_by_month(order_ledger(lines.join(trips, "order_id", "left_semi"), trips, prices)), changed_path)
    changed = read_stored(spark, changed_path)
    months = [row[0] for row in changed.select(MONTH).distinct().collect()]  # as many as the calendar has
    if not months:
        return []
    ledger = spark.read.schema(changed.schema).parquet(path).where(F.col(MONTH).isin(months))
    merged = ledger.join(changed, "order_id", "left_anti").select(*changed.columns).unionByName(changed)
    replace_table(merged, merged_path)
    _write(read_stored(spark, merged_path), path, "dynamic")
    return sorted(months)


# Jobs

def order_ledger_correct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger, merge the corrections into it and return the whole ledger as stored."""
    t = Tables(spark, base_dir)
    path = posixpath.join(output_dir(spark, "order_ledger_correct", base_dir), "ledger")
    store_ledger(order_ledger(t.customer_orders, t.runner_orders, t.pizza_prices), path)
    merge_corrections(path, t.customer_orders, t.pizza_prices, t.trip_corrections)
    return read_ledger(spark, path)
