"""Prepare a text corpus for training: identify, deduplicate, decontaminate and pack.

Every stage is a function of ``(spark, docs, sf_dir)`` that works on all documents its
predecessor kept. Each result is written as Parquet to the cluster's shared folder before
the next stage reads it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.decontaminate import benchmark_passages
from ordersight.llm.language_id import UNDETERMINED, identify, train, with_held_out
from ordersight.llm.packing import pack
from ordersight.llm.shingle_join import similar_documents
from ordersight.llm.storage import passing_tables, read_input, stored
from ordersight.llm.token_cache import vocabulary

# Words whose token ids a Python worker keeps after packing, while it serves other stages.
CACHED_WORDS = 100_000


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with a ``row`` number of its own, since ids may be missing or repeated.

    Rows read from files are numbered by their file and place in it, which every later read
    finds again. Others are stored with their numbers.
    """
    document = F.struct("*").alias("document")
    try:
        return docs.select(document, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"))
    except AnalysisException:
        return stored(docs.select(document, F.monotonically_increasing_id().alias("row")), "rows")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    rows = _numbered(docs)
    network = train(with_held_out(docs).where("not held_out"))
    languages = identify(rows.select(F.col("row").alias("doc_id"), "document.text", F.lit(False).alias("held_out")), network)
    unknown = stored(languages.where(F.col("lang_pred") == UNDETERMINED).select(F.col("doc_id").alias("row")), "unidentified")
    return rows.join(unknown, "row", "left_anti").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows that are copies or near copies of each other, the one with the smallest id.

    A row without ``doc_id`` is kept only if none of its group has one.
    """
    rows = _numbered(docs)
    with passing_tables(spark):
        groups = stored(
            similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id"), "groups")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row"))
        kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
        copies = stored(groups.join(kept, "row", "left_anti").select("row"), "copies", lasting=True)
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that hold no benchmark item."""
    rows = _numbered(docs)
    with passing_tables(spark):
        passages = benchmark_passages(rows.select(F.col("row").alias("doc_id"), "document.text"), read_input(spark, sf_dir, "benchmark"))
        found = stored(passages.select(F.col("doc_id").alias("row")).distinct(), "leaks", lasting=True)
    return rows.join(found, "row", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return stored(pack(docs, vocabulary("word_bpe_49k.json"), cached_words=CACHED_WORDS), "pieces")


STAGES = [
    ("language identification", keep_identified),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the packed pieces."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
