"""Aligned tokens of made-up texts, against a comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordersight.llm import token_alignment
from ordersight.llm.storage import stored
from ordersight.llm.token_alignment import align_tokens, aligned_documents_job, link_agreement
from ordersight.llm.token_cache import vocabulary

TEXTS = [
    "The quick brown fox", "the  quick\tbrown\n\nfoxes, unbelievably antidisestablishmentarian!", None, "", " ", "naïve café 😀 12345 “quoted”",
    "a▁b", "a<|endoftext|>b <s>", "x" * 3000, "the quick brown fox " * 400, "The quick brown fox", "\x00\x7f  odd",
]


def spelled(text: str) -> tuple[list, list]:
    """Ids with the byte ranges of both sides; empty where a side does not spell the text."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    letters = token_alignment._byte_alphabet()
    ids = first.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in ids]
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    b = []
    for i in pieces.encode(text):
        piece = pieces.IdToPiece(i)
        b.append((i, bytes([int(piece[1:-1], 16)]) if pieces.IsByte(i) else piece.replace("▁", " ").encode()))
    sides = []
    for tokens in (a, b):
        at, laid = 0, []
        for i, token in tokens:
            laid.append((i, at, at + len(token)))
            at += len(token)
        if b"".join(t for _, t in tokens) != b" " + text.encode():
            return [], []
        sides.append(laid)
    return tuple(sides)


def by_hand(texts: list[str | None]) -> list[tuple]:
    found, counts = [], Counter()
    for text in texts:
        a, b = spelled(text) if text else ([], [])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [tuple(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        written = ";".join("|".join(g) for g in groups)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(a, b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for a, b, g, links, digest in found]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("aligned"))
    rows = [(i, text, 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_matches_every_token_compared_with_every_other(spark, tables):
    found = {r[0]: tuple(r)[1:] for r in aligned_documents_job(spark, tables).collect()}
    expected = by_hand(TEXTS)
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert expected[0][0] and expected[5][0] and expected[8][0]  # these texts have tokens


def test_rare_pairs_are_joined(spark, tables):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    aligned = stored(align_tokens(documents, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")), "aligned")
    results = [sorted(map(tuple, link_agreement(aligned, size).collect())) for size in (0, 3, 1 << 20)]
    assert results[0] == results[1] == results[2]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_documents_job(spark, str(tmp_path)).collect() == []
