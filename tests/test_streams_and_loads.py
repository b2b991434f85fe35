"""Streaming jobs survive restarts and late files; load jobs are safe to rerun."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from ordersight.plans.ratings import latest_valid
from ordersight.sources import loads
from ordersight.sources.tables import read_table, read_table_stream
from ordersight.streaming import hourly, ratings
from ordersight.streaming.batches import read_batches, write_batch_partition


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_hourly_stream_restart_with_late_lines(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "customer_orders")
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(source, "customer_orders.parquet")
    out, checkpoint = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    cutoff = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    # The later file holds the 2021 lines plus every line of a few 2020 orders, so
    # those arrive long after later orders.
    late_orders = lines.where(F.col("order_time") < cutoff).select("order_id").distinct().limit(50)
    later = lines.where(F.col("order_time") >= cutoff).unionByName(lines.join(late_orders, "order_id", "left_semi").select(*lines.columns))
    first = lines.join(late_orders, "order_id", "left_anti").where(F.col("order_time") < cutoff)
    first.write.parquet(table)

    hourly.start_hourly_volume(read_table_stream(spark, source, "customer_orders"), out, checkpoint).awaitTermination()
    assert bag(hourly.hourly_volume(spark, out)) == bag(hourly.hourly_counts(first))

    later.write.mode("append").parquet(table)
    for _ in range(2):  # a restart with nothing new must not count anything twice
        hourly.start_hourly_volume(read_table_stream(spark, source, "customer_orders"), out, checkpoint).awaitTermination()
    assert bag(hourly.hourly_volume(spark, out)) == bag(hourly.hourly_counts(lines))


def test_replayed_batch_overwrites_its_partition(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "customer_orders").limit(500)
    counts = hourly.hourly_counts(lines)
    write_batch_partition(counts, scratch_dir, 7)
    write_batch_partition(counts, scratch_dir, 7)
    assert bag(hourly.hourly_volume(spark, scratch_dir)) == bag(counts)


def test_rating_stream_takes_latest_whatever_the_arrival_order(spark, sf001, scratch_dir):
    subs = read_table(spark, sf001, "rating_submissions")
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(source, "rating_submissions.parquet")
    out, checkpoint = os.path.join(scratch_dir, "ratings"), os.path.join(scratch_dir, "ckpt")
    # Newer submissions arrive first; the older ones (and repeats) arrive later.
    middle = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    subs.where(F.col("rated_at") >= middle).write.parquet(table)
    ratings.start_rating_upserts(read_table_stream(spark, source, "rating_submissions"), out, checkpoint).awaitTermination()
    subs.where(F.col("rated_at") < middle).unionByName(subs.limit(100)).write.mode("append").parquet(table)
    ratings.start_rating_upserts(read_table_stream(spark, source, "rating_submissions"), out, checkpoint).awaitTermination()
    assert bag(ratings.current_ratings(spark, out)) == bag(latest_valid(subs))


def test_empty_stream_table_reads_empty(spark, scratch_dir):
    assert read_batches(spark, os.path.join(scratch_dir, "missing"), hourly.TABLE_SCHEMA).count() == 0


def test_loads_replace_on_rerun(spark, sf001, scratch_dir):
    for _ in range(2):
        counts = dict(loads.load_loyalty_tables(spark, sf001, scratch_dir).collect())
    assert counts == {name: read_table(spark, sf001, name).count() for name in ("purchases", "menu", "members")}
    stored = spark.read.parquet(os.path.join(scratch_dir, "purchases"))
    assert dict(stored.dtypes) == {"customer_id": "string", "order_date": "date", "product_id": "int"}


def test_two_step_append_equals_input_even_when_rerun(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "customer_orders")
    path = os.path.join(scratch_dir, "lines")
    for _ in range(2):
        loads.store_first_lines(lines, path)
        loads.append_later_lines(lines, path)
    assert bag(spark.read.parquet(path)) == bag(lines)


def test_load_table_conforms_and_appends(spark, scratch_dir):
    df = spark.createDataFrame([("A", "2021-01-01", 1), ("A", "2021-01-01", 1)], "customer_id STRING, order_date STRING, product_id BIGINT")
    columns = [("customer_id", "string"), ("order_date", "date"), ("product_id", "int")]
    path = os.path.join(scratch_dir, "purchases")
    loads.load_table(df, columns, path)
    stored = loads.load_table(df, columns, path, mode="append")
    assert stored.count() == 4
    assert dict(stored.dtypes) == {"customer_id": "string", "order_date": "date", "product_id": "int"}
    assert loads.load_table(df, columns, path).count() == 2


def test_compaction_keeps_results_and_later_batches(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "customer_orders")
    table = os.path.join(scratch_dir, "hourly")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=7)
    write_batch_partition(hourly.hourly_counts(parts[0]), table, 0)
    write_batch_partition(hourly.hourly_counts(parts[1]), table, 1)
    assert hourly.compact_hourly_volume(spark, table) == 1
    assert hourly.compact_hourly_volume(spark, table) == 1  # nothing new: no second snapshot
    write_batch_partition(hourly.hourly_counts(parts[2]), table, 2)
    assert bag(hourly.hourly_volume(spark, table)) == bag(hourly.hourly_counts(lines))
    assert hourly.compact_hourly_volume(spark, table) == 2
    assert bag(hourly.hourly_volume(spark, table)) == bag(hourly.hourly_counts(lines))


def test_rating_compaction(spark, sf001, scratch_dir):
    subs = read_table(spark, sf001, "rating_submissions")
    table = os.path.join(scratch_dir, "ratings")
    newer, older = subs.randomSplit([1.0, 1.0], seed=3)
    write_batch_partition(latest_valid(newer), table, 0)
    ratings.compact_ratings(spark, table)
    write_batch_partition(latest_valid(older), table, 1)
    assert bag(ratings.current_ratings(spark, table)) == bag(latest_valid(subs))


def test_stream_with_scheduled_compaction(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "customer_orders")
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(source, "customer_orders.parquet")
    out, checkpoint = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    first, second, third = lines.randomSplit([1.0, 1.0, 1.0], seed=11)
    first.write.parquet(table)
    for more in (second, third, None):
        stream = read_table_stream(spark, source, "customer_orders")
        hourly.start_hourly_volume(stream, out, checkpoint, compact_every=2).awaitTermination()
        if more is not None:
            more.write.mode("append").parquet(table)
    assert os.path.isdir(out + "_snapshots")
    assert bag(hourly.hourly_volume(spark, out)) == bag(hourly.hourly_counts(lines))
