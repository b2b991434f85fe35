"""Alerts for orders that are neither picked up nor cancelled within an hour.

Order lines, trips and cancellations are one stream. Each micro-batch stores what it says
about its orders: the earliest order time, pickup and cancellation. Folding these parts is a
minimum or maximum per order, so rows may arrive in any order, repeatedly and however late, and
a batch that runs again replaces its own part. No watermark drops a late row, which would keep
a wrong alert alive.

The stored alerts are worked out from the folded orders after each run, which withdraws those
that late rows prove wrong.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions import pickup_timestamp
from ordersight.session import output_dir
from ordersight.sources.store import read_stored, replace_table
from ordersight.sources.tables import read_table_stream
from ordersight.streaming.batches import compact, read_current, write_batch_partition

DUE_MINUTES = 60
TABLE_SCHEMA = ("order_id BIGINT, placed_at TIMESTAMP_NTZ, newest_line TIMESTAMP_NTZ, runner_id BIGINT, "
                "picked_up_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ")


def order_signals(lines: DataFrame, runner_orders: DataFrame, cancellations: DataFrame) -> DataFrame:
    """What each row of the three tables says about its order, in the columns of ``TABLE_SCHEMA``."""
    time = F.lit(None).cast("timestamp_ntz")
    no_runner = F.lit(None).cast("long")
    columns = lambda placed, runner, picked, cancelled: (
        "order_id", placed.alias("placed_at"), placed.alias("newest_line"), runner.alias("runner_id"), picked.alias("picked_up_at"), cancelled.alias("cancelled_at"))
    return (
        lines.select(*columns(F.col("order_time"), no_runner, time, time))
        .unionByName(runner_orders.select(*columns(time, F.col("runner_id"), pickup_timestamp("pickup_time"), time)))
        .unionByName(cancellations.select(*columns(time, no_runner, time, F.col("cancelled_at"))))
    )


def fold_orders(signals: DataFrame) -> DataFrame:
    """One row per order; folding folded rows again changes nothing."""
    return signals.groupBy("order_id").agg(
        F.min("placed_at").alias("placed_at"), F.max("newest_line").alias("newest_line"), F.max("runner_id").alias("runner_id"),
        F.min("picked_up_at").alias("picked_up_at"), F.min("cancelled_at").alias("cancelled_at"))


def stuck_orders(orders: DataFrame, minutes: int = DUE_MINUTES) -> DataFrame:
    """Folded orders that were still open ``minutes`` after they were placed.

    The clock is the latest order time seen; orders that are not due by then give no row.
    """
    due, closed = F.col("placed_at") + F.make_dt_interval(mins=F.lit(minutes)), F.least("picked_up_at", "cancelled_at")
    judged = orders.select("order_id", "placed_at", due.alias("due_at"), "runner_id", closed.alias("closed_at"))
    now = orders.agg(F.max("newest_line")).scalar()
    return judged.where((F.col("due_at") <= now) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("due_at"))))


def start_order_watch(signals: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                      processing_time: str | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Start the stream of :func:`order_signals`; each batch's folded orders land in a partition of their own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(fold_orders(batch), table_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_dir, TABLE_SCHEMA, fold_orders)

    writer = signals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def store_alerts(spark: SparkSession, table_dir: str, alerts_dir: str) -> DataFrame:
    """Replace the stored alerts by those that hold now, and return them."""
    replace_table(stuck_orders(read_current(spark, table_dir, TABLE_SCHEMA, fold_orders)), alerts_dir)
    return read_stored(spark, alerts_dir)


def stuck_order_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over all rows that have arrived, then store and return the alerts."""
    out = output_dir(spark, "stuck_order_alerts", base_dir)
    table_dir = posixpath.join(out, "orders")
    stream = lambda name: read_table_stream(spark, base_dir, name)
    signals = order_signals(stream("customer_orders"), stream("runner_orders"), stream("order_cancellations"))
    start_order_watch(signals, table_dir, posixpath.join(out, "checkpoint")).awaitTermination()
    return store_alerts(spark, table_dir, posixpath.join(out, "alerts"))
