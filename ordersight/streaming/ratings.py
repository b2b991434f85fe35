"""Each order's current courier rating, kept up to date from the submission stream.

Per micro-batch the latest valid submission of each order is written to the batch's
partition; the table is keyed by ``order_id`` when read, by folding partitions with
the same maximum of ``(rated_at, rating)``. The fold is commutative and idempotent,
so arrival order, late edits and repeated rows never change the result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.plans.ratings import latest_valid
from ordersight.session import output_dir
from ordersight.sources.tables import read_table_stream
from ordersight.streaming.batches import compact, read_current, write_batch_partition

TABLE_SCHEMA = "order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ"


def start_rating_upserts(submissions_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         compact_every: int | None = None) -> StreamingQuery:
    """Start the stream: each batch's latest valid rating per order lands in its partition.

    With ``compact_every`` the batches are folded into a snapshot after every that many
    batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(latest_valid(batch), table_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_ratings(batch.sparkSession, table_dir)

    writer = submissions_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_per_order(rows: DataFrame) -> DataFrame:
    """Merge partial results: per order id, the latest (then highest) rating."""
    best = rows.groupBy("order_id").agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    return best.select("order_id", F.col("_best.rating").alias("rating"), F.col("_best.rated_at").alias("rated_at"))


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per order id: the rating and time of its latest valid submission."""
    return read_current(spark, table_dir, TABLE_SCHEMA, latest_per_order)


def compact_ratings(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the batches written so far into a snapshot (see ``batches.compact``)."""
    return compact(spark, table_dir, TABLE_SCHEMA, latest_per_order)


def rating_stream_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the submissions that have arrived, then return the table."""
    out = output_dir(spark, "rating_stream_latest", base_dir)
    table_dir = posixpath.join(out, "table")
    query = start_rating_upserts(
        read_table_stream(spark, base_dir, "rating_submissions"), table_dir, posixpath.join(out, "checkpoint")
    )
    query.awaitTermination()
    compact_ratings(spark, table_dir)
    return current_ratings(spark, table_dir)
