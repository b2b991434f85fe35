"""Archives, URL rules, vector groups and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordersight.llm.token_cache import TokenCache, vocabulary
from ordersight.llm.token_store import DirectCodes, read_tokens, write_tokens
from ordersight.llm.url_filter import RULES, judge_urls
from ordersight.llm.vector_dedup import similar_vectors
from ordersight.llm.warc import read_warc, write_warc


def test_direct_codes_give_any_token():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000)
    ids[::3] %= 200
    codes = DirectCodes.from_bytes(memoryview(DirectCodes.encode(ids).to_bytes()))
    assert [codes[i] for i in range(3000)] == ids.tolist()
    assert all((codes.slice(a, b) == ids[a:b]).all() for a in range(0, 3000, 217) for b in range(a, 3001, 501))
    with pytest.raises(IndexError):
        codes[3000]
    assert len(DirectCodes.encode(ids[:0]).slice(0, 0)) == 0


def test_full_word_cache_gives_the_same_ids():
    path = vocabulary("byte_bpe_50k.json")
    texts = [" ".join(f"word{i * k % 37}" for i in range(1, 15)) for k in range(1, 30)]
    small = TokenCache(path, max_words=20)
    assert [small.encode(text) for text in texts] == [TokenCache(path)._ids([text])[0] for text in texts]
    assert len(small.words) <= 20 + 14


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_of_many_texts_are_encoded_together(name, monkeypatch):
    cache = TokenCache(vocabulary(name))
    letters = lambda k: "".join("abcdefghij"[int(d)] for d in str(k * 7919))
    texts = [f"{letters(3 * k)} {letters(3 * k + 1)}.\n{letters(3 * k + 2)}" for k in range(1, 321)]
    texts[5:8] = [None, "", "two  blanks\u2003and\n\nlines "]
    want, sent, encode = [cache._ids([text or ""])[0] for text in texts], [], cache._ids
    monkeypatch.setattr(cache, "_ids", lambda strings: sent.extend(strings) or encode(strings))
    assert list(cache.encode_all(pa.array(texts))) == want
    assert len(sent) < len(texts) / 8


def test_token_archive_round_trip(spark, scratch_dir):
    texts = [(5000, "later text"), (2, None), (1, "a b\nc"), (3, ""), (1, "a b\nc"), (None, "no id"), (4, "long " * 20_000)]
    table, path = spark.createDataFrame(texts, "doc_id long, text string"), vocabulary("byte_bpe_50k.json")
    folder = f"{scratch_dir}/archive"
    got = sorted(map(tuple, read_tokens(write_tokens(table, folder, path, end_id=2), folder).collect()), key=lambda r: r[1])
    cache, at, want = TokenCache(path), 0, []
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = cache.encode(text or "") + b"\2\0\0\0"
        want.append((doc_id, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert got == want


def test_page_archive_round_trip(spark, scratch_dir):
    # Made up for the test: equal payloads, a null page, line breaks in a URL and in a payload.
    rows = [(7, "http://a/\r\nX: y", "same"), (3, "http://b", "same"), (9000, None, "same"), (4, "u", None), (5, "u", ""),
            (6, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "same")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    first, second = f"{scratch_dir}/first", f"{scratch_dir}/second"
    manifest = write_warc(table, first)
    got = {tuple(r) for r in read_warc(manifest, first).collect()}
    firsts = {"same": 3, "": 4}
    want = set()
    for page_id, _, html in rows:
        payload, refers = (html or "").encode(), firsts.get(html or "")
        refers = refers if page_id is not None and refers != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((page_id, len(payload), digest, "revisit" if refers else "response", refers))
    assert got == want
    # A second run over differently dealt rows writes the same files.
    again = write_warc(table.repartition(5), second)
    assert sorted(manifest.collect()) == sorted(again.collect())
    for row in manifest.collect():
        with open(f"{first}/{row.name}", "rb") as a, open(f"{second}/{row.name}", "rb") as b:
            assert a.read() == b.read()


def test_archives_are_cut_by_size(spark, scratch_dir):
    # Made up for the test: ids far apart, ids in a cluster with two stray ones, and pages without an id.
    page = lambda ids: spark.createDataFrame([(i, "u", f"{n:0100}") for n, i in enumerate(ids)], "page_id long, url string, html string")
    far = page(range(0, 3000 * 1_000_003, 1_000_003))
    assert [r.records for r in write_warc(far, f"{scratch_dir}/far").collect()] == [3000]
    for name, ids in {"clustered": [-(1 << 62), *range(2000), 1 << 62], "unknown": [None] * 2000}.items():
        manifest = write_warc(page(ids), f"{scratch_dir}/{name}", shard_bytes=20_000)
        counts = [r.records for r in manifest.collect()]
        assert sum(counts) == len(ids) and 10 <= len(counts) <= 13 and max(counts) <= 300
        got = [r.page_id for r in read_warc(manifest, f"{scratch_dir}/{name}").collect()]
        assert sorted(got, key=str) == sorted(ids, key=str)


def test_empty_tables_give_empty_archives(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string, shard string, size string")
    assert read_warc(write_warc(pages, f"{scratch_dir}/pages"), f"{scratch_dir}/pages").collect() == []
    documents = spark.createDataFrame([], "doc_id long, text string, range string")
    manifest = write_tokens(documents, f"{scratch_dir}/tokens", vocabulary("byte_bpe_50k.json"), end_id=2)
    assert read_tokens(manifest, f"{scratch_dir}/tokens").collect() == []


def test_page_archive_stores_every_payload_of_a_page(spark, scratch_dir):
    # Made up for the test: page 5 was fetched three times, and page 7 twice.
    rows = [(3, "u", "old"), (5, "u", "old"), (5, "u", "new"), (5, "u", "third"), (7, "u", "new"), (7, "u", "old")]
    folder = f"{scratch_dir}/archive"
    manifest = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    names = {base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(): html for _, _, html in rows}
    got = sorted((r.page_id, names[r.payload_digest], r.refers_to or 0) for r in read_warc(manifest, folder).collect())
    assert got == [(3, "old", 0), (5, "new", 0), (5, "old", 3), (5, "third", 0), (7, "new", 5), (7, "old", 3)]


def test_url_rules(spark):
    urls = {
        "http://Example.COM/en/a?q#f": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://x.net/es/1": ("net/es/", "block"), "https://x.net/de/1": (None, "allow"), "http://com": (None, "allow"),
        "http://telecom/": (None, "allow"), "http://a.com/": ("com/", "allow"), "example.com/en/": (None, "allow"), None: (None, "allow"),
        "x://y?http://example.com/en/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, "http://a.com/"])], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string")).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate([*urls.values(), ("com/", "allow")]))


def test_vector_groups_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((30, 16))
    vectors = [(i, (centres[i % 30] + 0.08 * random.standard_normal(16)).tolist(), i % 3) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, vectors[0][1], None),
           (905, [1e300 * x for x in vectors[0][1]], 0), (906, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    rows = [*vectors, (905, vectors[0][1], 0)]
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    found = sum(got[i].n_links for i, *_ in rows)
    assert 0.9 * (linked.sum() - len(rows)) <= found <= linked.sum() - len(rows)
    assert all(got[i].n_links <= linked[k].sum() - 1 for k, (i, *_) in enumerate(rows))
    assert got[905].component_id == got[0].component_id == 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (900, 901, 902, 903, 904, 906))


def test_pipeline_drops_copies_leaks_and_unreadable_texts(spark, tmp_path):
    import corpus_pipeline

    word = lambda k: "".join("abcdefghij"[int(d)] for d in str(k * 7919))
    text = lambda start: " ".join(word(start + i) for i in range(60))
    item = text(5000)
    rows = [(1, text(1)), (2, text(1)), (3, text(100)), (4, f"{text(300)} {item}"), (5, None), (6, "12"), (7, text(900))]
    spark.createDataFrame([(i, t, "aa", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {1, 3, 7}
    assert packed.where(F.col("length") > 2048).count() == 0


def test_pipeline_judges_rows_without_an_id_of_their_own(spark, tmp_path):
    import corpus_pipeline

    text = lambda start: " ".join("".join("abcdefghij"[int(d)] for d in str((start + i) * 7919)) for i in range(60))
    a, b, c, d, item = (text(k) for k in (1, 100, 300, 900, 5000))
    # Made up for the test: copies without an id, a repeated row, two texts under one id, a benchmark item without an id.
    rows = [(None, a), (None, a), (1, b), (1, b), (2, c), (2, a), (None, d), (None, d), (None, item), (3, f"{item} {text(700)}")]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    clean = corpus_pipeline.drop_benchmark_passages(spark, single, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted([(1, b), (2, c), (2, a), (0, d)])


def test_pipeline_stores_no_second_copy_of_documents_in_files(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    text = lambda start: " ".join("".join("abcdefghij"[int(d)] for d in str((start + i) * 7919)) for i in range(60))
    rows = [(1, text(1), "aa"), (1, text(1), "aa"), (None, text(1), "aa"), (2, "12", "aa"), (2, text(300), "aa")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tables, store = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, *a, **k: tables.append(df.columns) or store(df, *a, **k))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = [sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect()) for _, stage in corpus_pipeline.STAGES[:3]]
    every = [(i or 0, t) for i, t, _ in rows]
    assert kept == [sorted(x for x in every if x[1] != "12"), sorted([every[0], *every[3:]]), sorted(every)]
    assert tables and not any({"text", "document"} & set(columns) for columns in tables)
