"""A token archive with random access, stored as directly addressable codes.

A token id is split into chunks of eight bits. All lowest chunks form the first level; a
bitmap beside them marks the ids that go on, whose next chunks form the second level, and
so on. A rank directory counts the marks before every block of the bitmap, so the chunks of
any token are found directly and no block has to be decoded.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.files import Output, in_shards, one_task_per_file, open_folder
from ordersight.llm.storage import fresh_dir, read_input
from ordersight.llm.token_cache import token_cache, vocabulary

MAGIC = b"DACIDS01"
BLOCK_BITS = 512
# Neighbouring documents that share a shard, and the tokens after which a file is closed.
SHARD_DOCUMENTS = 4096
FILE_TOKENS = 1 << 22
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class DirectCodes:
    """Token ids as levels of ``(chunks, bitmap, ranks)``."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int):
        self.levels, self.length = levels, length

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bitmap = np.packbits(more, bitorder="little")
            bitmap = np.append(bitmap, np.zeros(-len(bitmap) % (BLOCK_BITS // 8), np.uint8))
            counts = _ONES[bitmap].reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
            levels.append(((rest & 255).astype(np.uint8), bitmap, (np.cumsum(counts) - counts).astype("<u4")))
            rest = rest[more] >> 8
        return cls(levels, len(ids))

    def __getitem__(self, place: int) -> int:
        """The token at ``place``, from its own chunks alone."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * depth)
            byte, bit = divmod(place, 8)
            if not bitmap[byte] >> bit & 1:
                return value
            first = place // BLOCK_BITS * (BLOCK_BITS // 8)
            before = int(_ONES[bitmap[first:byte]].sum()) + int(_ONES[bitmap[byte] & ((1 << bit) - 1)])
            place = int(ranks[place // BLOCK_BITS]) + before
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``: one run of chunks in every level."""
        ids, places = np.zeros(end - start, np.uint32), np.arange(end - start)
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            if start >= end:
                break
            ids[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            bits = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start]
            places = places[bits.astype(bool)]
            block = start // BLOCK_BITS
            before = np.unpackbits(bitmap[block * BLOCK_BITS // 8:start // 8 + 1], bitorder="little")[: start % BLOCK_BITS]
            start = int(ranks[block]) + int(before.sum()) if block < len(ranks) else 0
            end = start + len(places)
        return ids

    def to_bytes(self) -> bytes:
        parts = [struct.pack("<QQ", self.length, len(self.levels))]
        for arrays in self.levels:
            for array in arrays:
                parts += [struct.pack("<Q", array.nbytes), array.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: memoryview) -> DirectCodes:
        length, depth = struct.unpack_from("<QQ", data)
        at, levels = 16, []
        for _ in range(depth):
            arrays = []
            for kind in (np.uint8, np.uint8, np.dtype("<u4")):
                size, = struct.unpack_from("<Q", data, at)
                arrays.append(np.frombuffer(data[at + 8:at + 8 + size], kind))
                at += 8 + size
            levels.append(tuple(arrays))
        return cls(levels, length)


def write_file(folder: str, name: str, documents: list[tuple[int | None, bytes]]) -> int:
    """Write ``(doc_id, ids)`` in this order; returns the number of tokens."""
    ids = np.frombuffer(b"".join(d[1] for d in documents), "<u4")
    starts = np.cumsum([0, *(len(d[1]) // 4 for d in documents)]).astype("<i8")
    known = np.array([d[0] is not None for d in documents], np.uint8)
    output = Output(folder, name)
    output.write(MAGIC + struct.pack("<Q", len(documents)))
    output.write(np.array([d[0] or 0 for d in documents], "<i8").tobytes() + known.tobytes() + starts.tobytes())
    output.write(DirectCodes.encode(ids).to_bytes())
    output.commit()
    return len(ids)


def read_file(folder: str, name: str) -> tuple[list[int | None], np.ndarray, DirectCodes]:
    """``(doc_ids, starts, codes)``; starts has one entry more than documents."""
    files, root = open_folder(folder)
    with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
        data = memoryview(stream.read())
    if data[:8] != MAGIC:
        raise ValueError(f"{name} is not a token archive")
    count, = struct.unpack_from("<Q", data, 8)
    ids, known = np.frombuffer(data[16:16 + 8 * count], "<i8"), np.frombuffer(data[16 + 8 * count:16 + 9 * count], np.uint8)
    at = 16 + 9 * count
    starts = np.frombuffer(data[at:at + 8 * (count + 1)], "<i8")
    doc_ids = [int(i) if k else None for i, k in zip(ids, known, strict=True)]
    return doc_ids, starts, DirectCodes.from_bytes(data[at + 8 * (count + 1):])


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    cache, end = token_cache(tokenizer), np.array([end_id], "<u4").tobytes()
    shard, part, held, documents = None, 0, 0, []

    def finished() -> pa.RecordBatch:
        name = f"tokens-{shard:012d}-{part:05d}.dac"
        tokens = write_file(folder, name, documents)
        return pa.record_batch({"shard": [shard], "part": [part], "name": [name], "tokens": [tokens]})

    for batch in batches:
        for own, doc_id, ids in zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), cache.encode_all(batch["text"]), strict=True):
            if documents and (own != shard or held >= FILE_TOKENS):
                yield finished()
                part, held, documents = part + 1 if own == shard else 0, 0, []
            shard = own
            documents.append((doc_id, ids + end))
            held += len(documents[-1][1]) // 4
    if documents:
        yield finished()


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents(doc_id, text)`` into archive files in ascending order of ``doc_id``.

    Returns the manifest ``(shard, part, name, tokens, before)``; ``before`` counts the
    tokens of all earlier files. Each document ends with ``end_id``; a null or empty text is
    that id alone. Rows without ``doc_id`` come first and repeated rows are all stored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    manifest = in_shards(rows, "doc_id", rows.select("doc_id", F.lit(1).alias("size")), SHARD_DOCUMENTS, "text").select("shard", "doc_id", "text").mapInArrow(
        lambda batches: _write(batches, folder, tokenizer, end_id), "shard long, part long, name string, tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    files = documents.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, before in zip(batch["name"].to_pylist(), batch["before"].to_pylist(), strict=True):
            doc_ids, starts, codes = read_file(folder, name)
            sums = [zlib.crc32(codes.slice(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), starts[1:].tolist(), strict=False)]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "start": starts[:-1] + before,
                "n_tokens": np.diff(starts), "ids_crc32": pa.array(sums, pa.int64()),
            })


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from the files."""
    return one_task_per_file(manifest.select("name", "before")).mapInArrow(
        lambda batches: _read(batches, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents as token ids and read the archive back."""
    folder = fresh_dir(spark, "tokens")
    manifest = write_tokens(read_input(spark, base_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_tokens(manifest, folder)
