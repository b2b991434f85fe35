"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences are laid over the bytes of a blank and the text. ``pandas.merge_asof``
finds, for the start of each token, the other side's token that covers it; taken both ways
these are all pairs of tokens that overlap. Wherever tokens of both sides end together, the
text is cut into groups, the smallest stretches that both sides cover with whole tokens.

Counting over the corpus how often two ids overlap tells which id of one vocabulary stands
best for an id of the other, for example to carry embeddings over to a new tokenizer.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input, stored
from ordersight.llm.token_cache import vocabulary
from ordersight.llm.words import text_slices

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Id pairs, the most frequent ones, whose counts every task holds: 17 MB. Others are joined.
MAX_FREQUENT = 1 << 20
# A pair is one number: the first id in the upper and the second in the lower 32 bits.
_LOWER = (1 << 32) - 1


def _byte_alphabet() -> dict[str, int]:
    """The letter that stands for each byte: itself if visible, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Side:
    """The bytes of every token of one vocabulary, and how its id is written in a group."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = {end: np.array([f"{i}{end}" for i in range(len(tokens))], object) for end in ",|;"}

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class Tokenizers:
    """A byte-level vocabulary, whose ids follow the order of its merges, and a sentence-piece model."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as file:
            described = json.load(file)
        letters, special = _byte_alphabet(), {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        self.a = _Side([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.b = _Side([
            bytes([int(piece[3:5], 16)]) if self.pieces.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.IdToPiece, range(self.pieces.GetPieceSize())))])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides for each text; none where a side does not spell a blank and the text."""
        firsts = [self.bytes.encode_ordinary(" " + text) if text else [] for text in texts]
        seconds = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or not self.a.spells(firsts[i], whole) or not self.b.spells(seconds[i], whole):
                firsts[i], seconds[i] = [], []
        return firsts, seconds


@functools.cache
def _tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    return Tokenizers(byte_path, piece_path)


def _laid_out(documents: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """All ids, and for each token its document, where it starts among the bytes of all documents, and its place."""
    sizes = [len(ids) for ids in documents]
    ids = np.concatenate([np.zeros(0, np.int64), *(np.array(document, np.int64) for document in documents)])
    starts = np.cumsum(lengths[ids]) - lengths[ids]
    return ids, pd.DataFrame({"document": np.repeat(np.arange(len(documents)), sizes), "start": starts, "place": np.arange(len(ids))})


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte."""
    covering_b = pd.merge_asof(a, b, on="start", by="document", suffixes=("_a", "_b"))
    covering_a = pd.merge_asof(b, a, on="start", by="document", suffixes=("_b", "_a"))
    # Tokens that start together were found from the first side already.
    covering_a = covering_a[~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)]
    return tuple(np.concatenate([covering_b[f"place_{side}"], covering_a[f"place_{side}"]]).astype(np.int64) for side in "ab")


def _align(texts: pa.Array, tokenizers: Tokenizers) -> dict[str, pa.Array]:
    firsts, seconds = tokenizers.encode(texts.to_pylist())
    count = len(firsts)
    (ids_a, a), (ids_b, b) = _laid_out(firsts, tokenizers.a.lengths), _laid_out(seconds, tokenizers.b.lengths)
    ends_a, ends_b = a["start"].to_numpy() + tokenizers.a.lengths[ids_a], b["start"].to_numpy() + tokenizers.b.lengths[ids_b]
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups_a, groups_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)

    written = np.empty(len(ids_a) + len(ids_b), object)
    for ids, ends, side, end, places in (
        (ids_a, ends_a, tokenizers.a, "|", np.searchsorted(groups_b, groups_a)),
        (ids_b, ends_b, tokenizers.b, ";", np.searchsorted(groups_a, groups_b, side="right")),
    ):
        last = np.isin(ends, cuts, assume_unique=True)
        written[places + np.arange(len(ids))] = np.where(last, side.written[end][ids], side.written[","][ids])

    of_document = lambda numbers: np.bincount(numbers, minlength=count)
    document_a = a["document"].to_numpy()
    n_a, n_b = of_document(document_a), of_document(b["document"].to_numpy())
    bounds = np.cumsum(np.r_[0, n_a + n_b])
    left, right = _overlaps(a, b)
    keys = (document_a[left] * len(tokenizers.a.tokens) + ids_a[left]) * len(tokenizers.b.tokens) + ids_b[right]
    keys, links = np.unique(keys, return_counts=True)
    keys, second = np.divmod(keys, len(tokenizers.b.tokens))
    document, first = np.divmod(keys, len(tokenizers.a.tokens))
    offsets = pa.array(np.searchsorted(document, np.arange(count + 1)).astype(np.int32))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(of_document(document_a[np.isin(ends_a, cuts, assume_unique=True)])),
        "groups": pa.array(["".join(written[s:e])[:-1] for s, e in zip(bounds, bounds[1:], strict=False)], pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(first << 32 | second)),
        "links": pa.ListArray.from_arrays(offsets, pa.array(links.astype(np.int64))),
    }


def _aligned(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    tokenizers, row = _tokenizers(byte_path, piece_path), TaskContext.get().partitionId() << 40
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            rows = pa.array(np.arange(row, row + len(texts)))
            yield pa.record_batch({"row": rows, "doc_id": batch["doc_id"].slice(first, len(texts))} | _align(texts, tokenizers))
            row += len(texts)


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per row of ``documents(doc_id, text)`` with its aligned tokens.

    ``byte_path`` is a byte-level vocabulary (side a) and ``piece_path`` a sentence-piece
    model (side b); every executor can read both. Columns: a ``row`` number, ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, the ``groups`` in order, written as
    ``a1,a2|b1;a3|b2,b3``, and the distinct overlapping id ``pairs`` (a in the upper, b in
    the lower 32 bits) with how many ``links`` each has. Null and empty texts, and those that a
    side does not spell byte for byte, have no tokens: zeros, an empty text and empty lists.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _aligned(batches, byte_path, piece_path),
        "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many links hold an id pair, and whether no other pair of its b id has more."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "links")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.links").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit(_LOWER))
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _looked_up(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent pairs of each document, and its other pairs."""
    for batch in batches:
        own, links = batch["pairs"].flatten().to_numpy(), batch["links"].flatten().to_numpy()
        bounds = np.cumsum(np.r_[0, pc.list_value_length(batch["pairs"]).to_numpy()])
        at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1) if len(pairs) else np.zeros(len(own), np.int64)
        known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
        total = lambda values: np.diff(np.r_[0, np.cumsum(values)][bounds])
        rare = pa.array(np.r_[0, np.cumsum(~known)][bounds].astype(np.int32))
        yield pa.record_batch({
            "row": batch["row"],
            "n_links": total(links), "n_best": total(np.where(known, best[at] * links, 0)) if len(pairs) else total(links * 0),
            "count_sum": total(np.where(known, counts[at] * links, 0)) if len(pairs) else total(links * 0),
            "pairs": pa.ListArray.from_arrays(rare, pa.array(own[~known])), "links": pa.ListArray.from_arrays(rare, pa.array(links[~known])),
        })


def link_agreement(aligned: DataFrame, max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` for each row of a stored result of :func:`align_tokens`.

    ``n_best`` is how many of a document's links hold the pair that is the most frequent of
    its b id in the whole corpus, ties included; ``count_sum`` adds up the corpus-wide counts
    of the pairs over the links. The ``max_frequent`` most frequent pairs, which nearly all
    links hold, are looked up where the documents are; the other pairs are joined.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    table = counts.orderBy(F.desc("count"), "pair").limit(max_frequent).toArrow().sort_by("pair")
    pairs, number, best = (table[name].to_numpy() for name in ("pair", "count", "best"))
    sums = stored(aligned.select("row", "pairs", "links").mapInArrow(
        lambda batches: _looked_up(batches, pairs, number, best),
        "row long, n_links long, n_best long, count_sum long, pairs array<long>, links array<long>"), "link-sums")
    rare = sums.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("row", F.col("p.pairs").alias("pair"), "p.links")
    rare = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"), F.sum(F.col("count") * F.col("links")).alias("rare_sum"))
    return sums.join(rare, "row", "left").select(
        "row", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def aligned_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents: sizes and a digest of their aligned tokens, and how well their links agree with the corpus."""
    aligned = align_tokens(read_input(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    digested = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return digested.drop("pairs", "links").join(link_agreement(digested), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
