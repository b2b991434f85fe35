"""Load jobs: raw tables stored under declared schemas.

Loads never clean: identical rows, repeated trip rows and placeholder text are stored
as read. Every load replaces the stored table as a whole, so a rerun (after a failure
or by mistake) leaves the same tables as a single run.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.schemas import DELIVERY_TABLES, LOYALTY_STORED_COLUMNS, LOYALTY_TABLES
from ordersight.session import output_dir
from ordersight.sources.store import append_table, read_stored, replace_table
from ordersight.sources.tables import read_table

# Order lines stored before this instant go in the first load, the rest are appended.
APPEND_CUTOFF = dt.datetime(2021, 1, 1, 0, 0, 0)


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` (name, Spark type) in order, cast to their declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def load_table(df: DataFrame, columns: Sequence[tuple[str, str]], path: str | None = None,
               mode: str = "overwrite") -> DataFrame:
    """Conform ``df`` to declared ``columns`` and, with ``path``, store it.

    ``mode`` is ``"overwrite"`` (replace the stored table) or ``"append"``. Returns the
    conformed rows (read back from storage when stored).
    """
    conformed = conform(df, columns)
    if path is None:
        return conformed
    if mode == "overwrite":
        replace_table(conformed, path)
    elif mode == "append":
        append_table(conformed, path)
    else:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    return read_stored(df.sparkSession, path)


def stored_row_counts(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """``table_name`` and ``rows`` of each stored table, counted from what was stored."""
    counts = [
        read_stored(spark, posixpath.join(out_dir, name)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def load_loyalty_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store purchases, menu and members conformed to their declared column types."""
    for name in LOYALTY_TABLES:
        stored = conform(read_table(spark, base_dir, name), LOYALTY_STORED_COLUMNS[name])
        replace_table(stored, posixpath.join(out_dir, name))
    return stored_row_counts(spark, out_dir, LOYALTY_TABLES)


def load_delivery_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the eight delivery tables under their declared schemas, text kept as sent."""
    for name in DELIVERY_TABLES:
        replace_table(read_table(spark, base_dir, name), posixpath.join(out_dir, name))
    return stored_row_counts(spark, out_dir, DELIVERY_TABLES)


def _before_cutoff(cutoff: dt.datetime):
    # A zoneless literal built from text: a Python datetime literal would pass through
    # the local and session time zones on its way to timestamp_ntz.
    return F.col("order_time") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def store_first_lines(lines: DataFrame, path: str, cutoff: dt.datetime = APPEND_CUTOFF) -> None:
    """First load: replace the stored lines with those ordered before ``cutoff``."""
    replace_table(lines.where(_before_cutoff(cutoff)), path)


def append_later_lines(lines: DataFrame, path: str, cutoff: dt.datetime = APPEND_CUTOFF) -> None:
    """Second load: append every other line (at or after ``cutoff``, or without a time)."""
    append_table(lines.where(~F.coalesce(_before_cutoff(cutoff), F.lit(False))), path)


# Jobs

def loyalty_tables_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_loyalty_tables(spark, base_dir, output_dir(spark, "loyalty_tables_load", base_dir))


def delivery_tables_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_delivery_tables(spark, base_dir, output_dir(spark, "delivery_tables_load", base_dir))


def order_lines_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store order lines in two loads and return the stored table."""
    lines = read_table(spark, base_dir, "customer_orders")
    path = output_dir(spark, "order_lines_append", base_dir)
    store_first_lines(lines, path)
    append_later_lines(lines, path)
    return read_stored(spark, path)
