"""Judge page URLs by allow and block rules for hosts and paths.

A rule names a host, which stands for all its subdomains, and the beginning of a path. A
URL is looked up under every host suffix and path beginning that a rule could have. A
blocked Bloom filter of the listed rules lets only possible hits pass to an exact join,
which removes the false ones. A URL that no rule fits is not listed and so allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import bloom
from ordersight.llm.storage import read_input

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The default rules: (verdict, host, beginning of the path).
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _possible(batches: Iterator[pa.RecordBatch], listed: bloom.BlockedBloom) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(listed.may_contain(batch["key"].to_numpy())))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. The longest fitting
    rule wins, counting host and path; of equally long ones that with the longer host, and
    ``block`` over ``allow`` if a rule is listed as both. ``rule`` is null where none fits.
    Null URLs and URLs without ``://`` have an empty host and path, which no rule fits.
    Repeated rows and rows without ``page_id`` are judged like any other.
    """
    rules = rules.select("verdict", "host", "path").where("verdict is not null and host <> '' and path is not null").distinct()
    listed = bloom.build(rules.select(F.xxhash64("host", "path").alias("key")), F.col("key"))
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    lookups = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("rule_host"), beginnings.alias("beginnings"))
        .select("host", "path", "rule_host", F.explode("beginnings").alias("rule_path"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
    )
    possible = lookups.mapInArrow(lambda batches: _possible(batches, listed), lookups.schema).drop("key")
    exact = rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    fitting = possible.join(exact, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), "verdict", rule.alias("rule"))).alias("best"))
    return judged.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts of the default rules on all pages."""
    return judge_urls(read_input(spark, base_dir, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
