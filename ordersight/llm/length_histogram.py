"""Exact token counts of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths. Running sums over the
histogram then answer totals, quantiles and truncated totals, with no further pass over
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input
from ordersight.llm.token_cache import token_cache, vocabulary


def _lengths(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    cache = token_cache(path)
    for batch in batches:
        lengths = [len(ids) // 4 for ids in cache.encode_all(batch["text"])]
        values, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
        yield pa.record_batch({"n_tokens": values, "documents": counts})


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(n_tokens, documents)`` for every encoded length; a null or empty text has length 0."""
    return documents.select(F.col("text").cast("string")).mapInArrow(
        lambda batches: _lengths(batches, tokenizer), "n_tokens long, documents long"
    ).groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """The histogram with totals for a context limit of each of its lengths.

    Adds ``longer_documents`` (cut by that limit), ``tokens_kept`` (tokens that remain when
    every document is cut to the limit), ``total_tokens`` and ``quantile`` (the share of
    documents that fit whole). The window runs over distinct lengths, not documents. An
    empty histogram stays empty.
    """
    after = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    longer = F.coalesce(F.sum("documents").over(after), F.lit(0))
    longer_tokens = F.coalesce(F.sum(F.col("n_tokens") * F.col("documents")).over(after), F.lit(0))
    everything = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.select(
        "n_tokens", "documents", longer.alias("longer_documents"), longer_tokens.alias("longer_tokens"),
        F.sum("documents").over(everything).alias("total_documents"),
        F.sum(F.col("n_tokens") * F.col("documents")).over(everything).alias("total_tokens"),
    ).select(
        "n_tokens", "documents", "longer_documents",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("tokens_kept"),
        "total_tokens", (1 - F.col("longer_documents") / F.col("total_documents")).alias("quantile"),
    )


def tokens_within(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """``limits(context_limit)`` with ``tokens_kept``: the corpus total when documents are cut there.

    Any limit may be asked for, also between or beyond the lengths that occur. The limits
    are few and chosen by the caller.
    """
    totals = context_totals(histogram)
    known = totals.agg(F.sort_array(F.collect_list(F.struct("n_tokens", "tokens_kept", "longer_documents"))).alias("known"))
    below = F.element_at(F.filter("known", lambda k: k["n_tokens"] <= F.col("context_limit")), -1)
    documents = histogram.agg(F.sum("documents").alias("all_documents"))
    return limits.join(F.broadcast(known)).join(F.broadcast(documents)).withColumn("below", below).select(
        "context_limit",
        F.when(F.col("below").isNull(), F.col("context_limit") * F.coalesce("all_documents", F.lit(0)))
        .otherwise(F.col("below.tokens_kept") + (F.col("context_limit") - F.col("below.n_tokens")) * F.col("below.longer_documents"))
        .alias("tokens_kept"),
    )


def document_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_totals(length_histogram(read_input(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json")))
