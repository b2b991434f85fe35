"""Tables that cut the lineage between the steps of one job."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordersight.session import shared_dir

# What a Python worker gets at once. Spark's default, 10,000 whole texts of any length, takes a good
# share of an executor's memory: once in the worker and twice in the buffers that lead there.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Shuffle files go as soon as their table is written; else they stay until the driver happens to collect its garbage.
WRITE_SETTINGS = BATCH_LIMITS | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Folders to remove at the end of the innermost ``passing_tables`` block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no other run uses, below the cluster's shared folder."""
    return posixpath.join(shared_dir(spark), "ordersight-llm", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` wrote inside the block when it ends, but for lasting ones.

    What is read after the block may only depend on lasting tables and on those stored before.
    """
    paths: list[str] = []
    outer = _PASSING.set(paths)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps read finished files, so a lost executor repeats only its own tasks.
    A ``lasting`` table outlives the :func:`passing_tables` block that it is stored in.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), {k: spark.conf.get(k) for k in WRITE_SETTINGS}
    if not lasting and _PASSING.get() is not None:
        _PASSING.get().append(path)
    for k, value in WRITE_SETTINGS.items():
        spark.conf.set(k, value)
    try:
        df.write.parquet(path)
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    return spark.read.schema(df.schema).parquet(path)


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``base_dir``."""
    return spark.read.parquet(posixpath.join(base_dir.rstrip("/"), f"{name}.parquet"))
