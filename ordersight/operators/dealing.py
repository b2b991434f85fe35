"""Dealing rows out by key, so that a task's memory follows the rows and not their compressed size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in as many partitions as the session shuffles to, equal ``keys`` together.

    A join by ``keys`` keeps all these partitions on both sides, and so do groupings in the
    same stage. Left to itself, adaptive execution merges partitions up to a compressed size,
    and ids compress so well that one task then sorts or counts over ten million rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
