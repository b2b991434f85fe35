"""Files that Spark's tasks write themselves, below any folder that pyarrow can open.

A task writes under a temporary name and moves the finished file to its final name, which
depends only on the content's place in the output. A task that runs twice so replaces a
file by an equal one. Readers go by a manifest, a Parquet table of the finished files that
Spark commits as a whole after the last task.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.storage import stored


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class Output:
    """One file under a temporary name until :meth:`commit`."""

    def __init__(self, folder: str, name: str):
        self.files, root = open_folder(folder)
        self.path = posixpath.join(root, name)
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.files.create_dir(root, recursive=True)
        self.stream = self.files.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.stream.close()
        self.files.move(self.temporary, self.path)


def in_shards(rows: DataFrame, key: str, sizes: DataFrame, target: int, *then: Column | str) -> DataFrame:
    """``rows`` in order of ``key``, dealt out in shards of about ``target`` bytes, rows or the like, with a ``shard`` column.

    ``sizes`` has ``key`` and ``size`` of whatever counts. It is summed up in ranges of keys, about
    four for each shard, and a key's place among all sizes is read off its place in its range. So
    shards are even whether keys are dense, far apart or clustered. A shard rises with its keys and
    holds all rows of each of them. Rows without a key go to shards below 0 by their other columns.

    All rows of a shard are in one partition, in order, so a shard's content does not
    depend on how many tasks there are.
    """
    place, has_key = F.col(key).cast("double"), F.col(key).isNotNull()
    found = sizes.agg(
        F.min(place).alias("low"), F.max(place).alias("high"), F.sum(F.when(has_key, F.col("size"))).alias("keyed"), F.sum(F.when(~has_key, F.col("size"))).alias("rest")).first()
    low, count = found.low or 0.0, 4 * ((found.keyed or 0) // target + 1)
    width = max(1.0, ((found.high or 0.0) - low) / count)
    key_range = F.floor((place - low) / width)
    ranges = sizes.where(has_key).groupBy(key_range.alias("range")).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.sum("size").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = stored(ranges.withColumn("before", before), "ranges")
    without_key = -1 - F.pmod(F.xxhash64(*then), F.lit((found.rest or 0) // target + 1))
    share = (place - F.col("first")) / (F.col("last") - F.col("first") + 1)
    shard = F.coalesce(F.floor((F.col("before") + F.col("held") * share) / target), F.col("range"))
    return rows.withColumn("range", F.coalesce(key_range, without_key)).join(ranges, "range", "left").select(
        *rows.columns, shard.alias("shard")).repartition("shard").sortWithinPartitions("shard", key, *then)


def one_task_per_file(manifest: DataFrame) -> DataFrame:
    """The manifest's rows spread over as many tasks as files, which Spark would merge for being short."""
    return manifest.repartition(max(1, manifest.count()), "name")
