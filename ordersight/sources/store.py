"""Stored tables: Parquet folders that a job replaces as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier run stored there.

    Spark's file commit protocol writes into a staging folder and moves files into
    place when every task has succeeded, so a lost executor's task is simply rerun.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
