"""Pizzas ordered per clock hour, kept up to date from the order-line stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.session import output_dir
from ordersight.sources.tables import read_table_stream
from ordersight.streaming.batches import compact, read_current, write_batch_partition

WINDOW = "1 hour"
TABLE_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, lines BIGINT"


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Lines per one-hour window aligned to whole hours of ``order_time``."""
    window = F.window("order_time", WINDOW)
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(window.alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines")
    )


def start_hourly_volume(lines_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None,
                        compact_every: int | None = None) -> StreamingQuery:
    """Start the stream: each micro-batch's hourly counts land in their own partition.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    runs on ``processing_time`` triggers until stopped. With ``compact_every`` the
    batches are folded into a snapshot after every that many batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(hourly_counts(batch), table_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_hourly_volume(batch.sparkSession, table_dir)

    writer = lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def sum_per_window(rows: DataFrame) -> DataFrame:
    """Merge partial hourly counts: the sum per window."""
    return rows.groupBy("window_start", "window_end").agg(F.sum("lines").cast("bigint").alias("lines"))


def hourly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current hourly volumes: newest snapshot plus later batches, summed per window."""
    return read_current(spark, table_dir, TABLE_SCHEMA, sum_per_window)


def compact_hourly_volume(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the batches written so far into a snapshot (see ``batches.compact``)."""
    return compact(spark, table_dir, TABLE_SCHEMA, sum_per_window)


def hourly_volume_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the order lines that have arrived, then return the table."""
    out = output_dir(spark, "hourly_volume_stream", base_dir)
    table_dir = posixpath.join(out, "table")
    query = start_hourly_volume(
        read_table_stream(spark, base_dir, "customer_orders"), table_dir, posixpath.join(out, "checkpoint")
    )
    query.awaitTermination()
    compact_hourly_volume(spark, table_dir)
    return hourly_volume(spark, table_dir)
