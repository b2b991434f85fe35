"""Writing one micro-batch's result idempotently, and folding the batches on read.

A stream table is a folder of batch partitions (``batch_id=<n>``), each holding one
micro-batch's partial result. Reading folds the partitions with the job's merge
(a sum of counts, or a maximum per key). To keep reads short as batches accumulate,
``compact`` folds every batch so far into a snapshot partition
(``snapshot/through=<n>``); readers then fold the newest snapshot with only the
batches after it. Compaction never deletes: older batches and snapshots stay until an
operator chooses to remove them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"
THROUGH_COLUMN = "through"


def write_batch_partition(result: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the partition ``batch_id=<batch_id>`` of ``table_dir`` with ``result``.

    Dynamic partition overwrite touches only that one partition.
    """
    (
        result.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(table_dir)
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batch partitions of ``table_dir``; an empty frame before the first batch."""
    return _read_or_empty(spark, table_dir, f"{schema}, {BATCH_COLUMN} BIGINT")


def snapshot_dir(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_snapshots"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(",")]


def _current(snapshots: DataFrame, batches: DataFrame, columns: list[str],
             fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    through = F.coalesce(snapshots.agg(F.max(THROUGH_COLUMN)).scalar(), F.lit(-1).cast("bigint"))
    latest = snapshots.where(F.col(THROUGH_COLUMN) == through).select(*columns)
    newer = batches.where(F.col(BATCH_COLUMN) > through).select(*columns)
    return fold(latest.unionByName(newer))


def _snapshots(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    return _read_or_empty(spark, snapshot_dir(table_dir), f"{schema}, {THROUGH_COLUMN} BIGINT")


def read_current(spark: SparkSession, table_dir: str, schema: str,
                 fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table's current rows: the newest snapshot folded with the batches after it."""
    return _current(_snapshots(spark, table_dir, schema), read_batches(spark, table_dir, schema),
                    _columns(schema), fold)


def compact(spark: SparkSession, table_dir: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold every batch written so far into a new snapshot; returns its batch number.

    The batch listing is taken once, so the snapshot's rows and its ``through`` number
    come from the same batches even while the stream keeps writing. Only that one
    number reaches the driver. Nothing happens when no batch is newer than the newest
    snapshot; a new snapshot goes to its own folder, never over one being read.
    """
    batches = read_batches(spark, table_dir, schema)
    snapshots = _snapshots(spark, table_dir, schema)
    through = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    newest = snapshots.agg(F.max(THROUGH_COLUMN)).first()[0]
    if through is None or (newest is not None and through <= newest):
        return newest
    rows = _current(snapshots, batches.where(F.col(BATCH_COLUMN) <= through), _columns(schema), fold)
    rows.write.mode("overwrite").parquet(posixpath.join(snapshot_dir(table_dir), f"{THROUGH_COLUMN}={through}"))
    return through
