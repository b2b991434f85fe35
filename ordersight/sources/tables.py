"""Readers for the raw tables under one base folder.

A table named ``t`` lives at ``<base>/t.parquet`` (one file or a folder of parts).
Readers use the declared schemas so column pruning and filter pushdown reach the
Parquet scan and no schema inference runs over the files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ordersight.schemas import RAW_SCHEMAS

# Streams take a file however old it is; Spark's default skips those a week older than the newest.
MAX_FILE_AGE = "36500d"


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream, files taken in arrival order.

    A file-stream source accepts a folder or a glob. Wrapping the last character of the
    table path in a one-character class turns it into a glob that matches exactly that
    path, whether the table is one file or a folder of part files. Files of any age are
    read, so the stream remembers every file; move read files out of the folder with the
    source's ``cleanSource`` option when their number grows too large.
    """
    path = table_path(base_dir, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)


class Tables:
    """The raw tables under one base folder, as attributes. Spark broadcasts a lookup by its size in bytes."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
