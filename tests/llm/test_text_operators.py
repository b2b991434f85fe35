"""Corpus operators on small made-up texts, against direct computations."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordersight.llm import language_id, shingle_join
from ordersight.llm.decontaminate import benchmark_passages
from ordersight.llm.language_id import document_languages, identified_documents
from ordersight.llm.length_histogram import context_totals, length_histogram, tokens_within
from ordersight.llm.maxent_lm import score_documents
from ordersight.llm.packing import best_fit, pack
from ordersight.llm.shingle_join import similar_documents
from ordersight.llm.token_cache import TokenCache, vocabulary
from ordersight.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, lang string, node string"


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, odd texts and rows without an id. ``node`` is a clashing name."""
    base, other = words(200, 1), words(150, 2)
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:100], *words(100, 3)]
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, " ".join(far)), (5, " ".join(other)),
        (6, None), (7, ""), (8, " \n\t "), (9, "two words"), (10, "Two  words"), (11, "x" * 50_000), (None, " ".join(base)),
        (12, "123 456 !!"), (13, " ".join(words(30_000, 4))), *((100 + i, " ".join([*base[:i], "new", *base[i + 1:]])) for i in range(0, 200, 4)),
    ]
    return spark.createDataFrame([(i, t, "aa", "n") for i, t in rows], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_similar_documents_match_brute_force(documents):
    texts = {r.doc_id: shingles(r.text) for r in documents.collect() if r.doc_id is not None}
    roots = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if texts[a] and texts[b] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]):
                    roots[a] = roots[b] = min(roots[a], roots[b])
        if all(roots[a] == roots[roots[a]] for a in roots):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()}
    assert got.pop(None) == (196, None)
    assert got == {i: (len(s), roots[i]) for i, s in texts.items()}


def test_a_thinly_spread_line_counts_as_common(monkeypatch):
    """Made-up texts: one in 40 ends in the same line, and a block holds about 40 texts."""
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 40 * 30)
    line = words(20, 70)
    texts = [" ".join(words(30, i) + (line if i % 40 == i // 40 % 40 else [])) for i in range(8000)]
    batch = pa.record_batch({"doc_id": pa.array(range(8000)), "text": pa.array(texts)})
    common = {n for rows in shingle_join._profiles(iter(batch.slice(i, 10) for i in range(0, 8000, 10)), 5)
              for is_document, n in zip(rows["is_document"].to_pylist(), rows["node"].to_pylist()) if not is_document}
    (_, found), = shingle_sets(pa.array([" ".join(line)]), 5)
    assert set(found.view(np.int64).tolist()) <= common


def test_similar_documents_of_an_empty_table(documents):
    assert similar_documents(documents.limit(0)).collect() == []


def test_benchmark_passages(spark, documents):
    item = words(40, 9)
    # Made up for the test: a passage word for word, one with a changed word, one cut in half.
    changed = [*item[:38], "changed", item[39]]
    texts = [(50, " ".join(words(30, 5) + item + words(30, 6))), (51, "Start, " + ", ".join(changed).upper()),
             (52, " ".join(item[:20] + words(40, 7))), (53, " ".join(item)), (53, " ".join(item))]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too few words"), (3, None), (None, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words, round(r.similarity, 3)) for r in benchmark_passages(rows, benchmark).collect()}
    assert found == {(50, 1): (30, 40, 1.0), (51, 1): (1, 40, round(34 / 38, 3)), (53, 1): (0, 40, 1.0)}
    assert benchmark_passages(rows, benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_their_parts_in_another_order(spark):
    item = words(50, 9)
    # Made up for the test: the item's halves swapped inside a longer text, and at the end of one.
    swapped = item[25:] + item[:25]
    texts = [(1, " ".join(words(30, 5) + swapped + words(30, 6))), (2, " ".join(words(30, 5) + swapped)), (3, " ".join(item[:25] + words(60, 7)))]
    found = benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.start, round(r.similarity, 3)) for r in found.collect()} == {(i, 30, round(42 / 50, 3)) for i in (1, 2)}


def test_cached_tokens_equal_whole_texts():
    from tokenizers import Tokenizer

    odd = ["", " ", "a  b", "a\n\nb c", "Tab\there", " lead", "trail ", "It's, don't.", "x\u00a0y", "É\u0301a b", "...", "a\x1cb", "<|endoftext|> a",
           "b \0a", "a \0a", "\u0130, \u0130 a", "\u0958, a. b", "a1, b.c d... e; \u0120 f"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain, cache = Tokenizer.from_file(vocabulary(name)), TokenCache(vocabulary(name))
        plain.encode_special_tokens = True
        for text in [*odd, " ".join(words(500, 8)), "One two.\nThree four, five\nsix"]:
            assert np.frombuffer(cache.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, (name, text)
        together = " ".join(odd[4:])  # the cache knows some of these words by now
        assert np.frombuffer(cache.encode(together), "<u4").tolist() == plain.encode(together, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(3)
    lengths = [draw.randint(1, 100) for _ in range(500)]
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
            room.append(min(fitting) - length)
        else:
            room.append(100 - length)
    windows, offsets, used = best_fit(lengths, 100)
    filled = Counter()
    for i in sorted(range(len(lengths)), key=lambda i: (windows[i], offsets[i])):
        assert offsets[i] == filled[windows[i]]
        filled[windows[i]] += lengths[i]
    assert used == len(room) and sorted(100 - f for f in filled.values()) == sorted(room)


def test_packing_places_every_token_once(documents):
    path = vocabulary("word_bpe_49k.json")
    cache, pieces = TokenCache(path), {}
    rows = pack(documents, path, capacity=256).collect()
    for row in sorted(rows, key=lambda r: r.start):
        pieces.setdefault(row.doc_id, []).append(row)
    for doc in documents.collect():
        ids, at = cache.encode(doc.text or "") + b"\1\0\0\0", 0
        for piece in pieces[doc.doc_id]:
            assert piece.start == at and piece.doc_tokens == len(ids) // 4
            assert piece.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + piece.length)])
            at += piece.length
        assert at == len(ids) // 4
    totals = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == totals[row.sequence_id]
        totals[row.sequence_id] += row.length
    assert max(totals.values()) <= 256


def test_token_totals_for_every_limit(spark, documents):
    path = vocabulary("byte_bpe_50k.json")
    cache = TokenCache(path)
    lengths = [len(cache.encode(r.text or "")) // 4 for r in documents.collect()]
    histogram = length_histogram(documents, path)
    assert {r.n_tokens: r.documents for r in histogram.collect()} == Counter(lengths)
    for row in context_totals(histogram).collect():
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths) and row.total_tokens == sum(lengths)
        assert row.longer_documents == sum(n > row.n_tokens for n in lengths)
    limits = spark.createDataFrame([(0,), (5,), (300,), (10**7,)], "context_limit long")
    assert {r.context_limit: r.tokens_kept for r in tokens_within(histogram, limits).collect()} == {
        limit: sum(min(n, limit) for n in lengths) for limit in (0, 5, 300, 10**7)}


def test_scores_and_their_base(documents):
    split = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None] for r in documents.collect()}
    checksum = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7
    counts = Counter(w for i, found in split.items() if checksum(i) != 2 for w in found)
    total = sum(counts.values())
    for row in score_documents(documents).collect():
        own = split[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (checksum(row.doc_id) == 2, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0 and math.isfinite(row.score)
    assert score_documents(documents.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Two made-up languages that differ in their letters.
    draw = random.Random(5)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(60))
    rows = [(i, make("abcde") if i % 2 else make("uvwéß"), "one" if i % 2 else "two", "x") for i in range(120)]
    rows += [(900, None, "one", "x"), (901, "12 34", "two", "x"), (902, make("abcde"), None, "x")]
    rows += [(1000 + i, make("klmno"), "und", "x") for i in range(30)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in document_languages(table).collect()}
    held_out = [i for i in range(120) if got[i].held_out]
    assert held_out and all(got[i].lang_pred == ("one" if i % 2 else "two") for i in held_out)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].score == 0 and got[902].lang_pred == "one"
    assert all(got[1000 + i].lang_pred in ("one", "two") for i in range(30))
    kept = identified_documents(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(got) - {900, 901}
    unlabelled = document_languages(table.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    kept = identified_documents(table.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.doc_id for r in kept.collect()} == set(got) - {900, 901}


def test_language_sample_holds_different_texts(spark):
    texts = [" ".join(words(8, seed)) for seed in range(language_id.SAMPLE_DOCUMENTS + 50)]
    table = spark.createDataFrame([(t, "one") for t in texts * 3], "text string, lang string")
    assert len({r.text for r in language_id._sample(table).collect()}) == language_id.SAMPLE_DOCUMENTS


def test_vocabulary_folder_is_named_by_the_environment():
    assert vocabulary("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
