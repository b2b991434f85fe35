"""Benchmark passages inside documents, found by SimHash windows.

A document is compared with a benchmark item through windows of the item's length. Every
window gets a 64-bit SimHash of its five-word shingles. The fingerprint is cut into
blocks, and the items are indexed under every block value within a few bits of their own,
so a window meets every item whose fingerprint lies within ``RADIUS`` bits. The exact
similarity of the weighted shingles then decides.

Windows are laid only where they can matter. Sliding a window right to its first shared
shingle never lowers its similarity, so windows start at shared shingles or end with the
document, whatever the order of the item's parts. Those that hold too few shared shingles
to be similar enough are left out. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input, stored

WIDTH = 5
# Blocks of a fingerprint as (first bit, bits), and the bits that may differ in one block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
BLOCK_RADIUS = 3
# Fingerprints that differ in at most so many bits differ in at most BLOCK_RADIUS bits of one block.
RADIUS = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def shingle_list(words: Column) -> Column:
    """Hashes of all five-word shingles in order; empty for fewer words."""
    last = F.size(words) - WIDTH
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]))
    return F.when(last >= 0, hashed).otherwise(F.array().cast("array<bigint>"))


def simhash(shingles: Column) -> Column:
    """Bit i is set where most shingle hashes have it set; a repeated shingle weighs more."""
    def with_bit(found: Column, bit: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda s: F.getbit(s, bit) == 1))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return F.when(2 * ones > F.size(shingles), found.bitwiseOR(one)).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _block(fingerprint: Column, first: int, bits: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists, weights being the times a shingle occurs."""
    times = lambda shingles, s: F.size(F.filter(shingles, lambda x: x == s))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, s: total + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def _index(items: DataFrame) -> DataFrame:
    """Each item under every block value within ``BLOCK_RADIUS`` bits of its own."""

    def block_entries(number: int, first: int, bits: int) -> Column:
        masks = F.filter(F.sequence(F.lit(0), F.lit((1 << bits) - 1)), lambda m: F.bit_count(m) <= BLOCK_RADIUS)
        own = _block(F.col("fingerprint"), first, bits)
        return F.transform(masks, lambda m: F.struct(F.lit(number).alias("block"), own.bitwiseXOR(m).alias("value")))

    entries = [block_entries(number, *block) for number, block in enumerate(BLOCKS)]
    return items.select("item_id", "n_words", F.explode(F.concat(*entries)).alias("entry")).select("item_id", "n_words", "entry.*")


def _starts(similarity: float) -> Column:
    """First words of the windows that hold enough of the sorted ``places`` of shared shingles.

    Of ``a`` shingles in the window and ``b`` in the item, ``similarity * (a + b) / (1 + similarity)``
    must be shared.
    """
    length = F.least("n_words", "doc_words") - (WIDTH - 1)
    needed = F.ceil(F.lit(similarity / (1 + similarity)) * (length + F.col("n_words") - (WIDTH - 1)) - 1e-6)
    needed = F.greatest(needed, F.lit(1)).cast("int")
    last = F.greatest(F.col("doc_words") - F.col("n_words"), F.lit(0))
    # The place that completes a window's needed ones must lie inside it.
    inner = F.filter("places", lambda at, i: (at < last) & (F.get("places", i + needed - 1) < at + length))
    final = F.when(F.get("places", F.size("places") - needed) >= last, F.array(last)).otherwise(F.array().cast("array<int>"))
    return F.concat(inner, final)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, n_words, similarity)``: each item that a document holds.

    ``start`` is the window's first word and ``n_words`` its length; of several windows the
    most similar and then the first one is returned. A window begins with five words that
    an item has too, unless it ends with the document. Case and punctuation don't count.
    Items of fewer than five words, documents of fewer words and null texts match nothing,
    nor do rows without an id. Repeated rows of either table are reported once. Other
    columns are ignored.
    """
    items = stored(
        benchmark.select("item_id", word_list(F.col("text")).alias("words")).where("item_id is not null").distinct()
        .select("item_id", F.size("words").alias("n_words"), shingle_list(F.col("words")).alias("item_shingles"))
        .where(F.size("item_shingles") > 0).withColumn("fingerprint", simhash(F.col("item_shingles"))), "items"
    )
    places = items.select("n_words", F.explode("item_shingles").alias("shingle")).distinct()
    # Rows that repeat an id may differ in their texts.
    texts = documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    shared = (
        texts.select("doc_id", "version", word_list(F.col("text")).alias("words"))
        .select("doc_id", "version", F.size("words").alias("doc_words"), F.posexplode(shingle_list(F.col("words"))).alias("at", "shingle"))
        .join(places, "shingle")
    )
    spots = stored(
        shared.groupBy("doc_id", "version", "doc_words", "n_words").agg(F.sort_array(F.collect_set("at")).alias("places"))
        .withColumn("starts", _starts(similarity)).where(F.size("starts") > 0)
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("starts", "n_words")).alias("spots")), "spots"
    )
    windows = stored(
        texts.join(spots, ["doc_id", "version"]).distinct()
        .select("doc_id", "spots", word_list(F.col("text")).alias("words"))  # a lambda must not split the text anew
        .select("doc_id", "spots", shingle_list(F.col("words")).alias("shingles"))
        .select("doc_id", "shingles", F.explode("spots").alias("spot"))
        .select("doc_id", "shingles", "spot.n_words", F.explode("spot.starts").alias("start"))
        .select("doc_id", "start", "n_words", F.slice("shingles", F.col("start") + 1, F.col("n_words") - WIDTH + 1).alias("shingles"))
        .withColumn("fingerprint", simhash(F.col("shingles"))), "windows",
    )
    probes = windows.select(
        "doc_id", "start", "n_words", "shingles",
        F.explode(F.array(*[
            F.struct(F.lit(number).alias("block"), _block(F.col("fingerprint"), first, bits).alias("value"))
            for number, (first, bits) in enumerate(BLOCKS)
        ])).alias("probe"),
    ).select("doc_id", "start", "n_words", "shingles", "probe.*")
    verified = (
        probes.join(_index(items), ["n_words", "block", "value"]).join(items.select("item_id", "item_shingles"), "item_id")
        .select("doc_id", "item_id", "start", "n_words", _similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), "start", "n_words", "similarity")).alias("best")
    ).select("doc_id", "item_id", "best.start", "best.n_words", "best.similarity")


def benchmark_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return benchmark_passages(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "benchmark"))
