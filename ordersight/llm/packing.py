"""Pack documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows. The remainders, longest
first, each go into the open window that they fill best; a segment tree over the remaining
capacities finds it. Each task packs the documents it reads, so nothing is shuffled and
only a task's last few windows stay partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input
from ordersight.llm.token_cache import MAX_WORDS, token_cache, vocabulary

# Documents that are packed together; their pieces are all that a task holds.
PACKED_TOGETHER = 1 << 17
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows in a segment tree indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``, and its room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.counts[node]:
                    node += 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """The window and offset of each piece, and the number of windows. Lengths are 1 to ``capacity``."""
    windows, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    open_windows = OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found, used = (used, capacity), used + 1
        windows[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > lengths[i]:
            open_windows.put(found[0], found[1] - lengths[i])
    return windows, offsets, used


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, cached_words: int) -> Iterator[pa.RecordBatch]:
    cache, end = token_cache(path, cached_words), np.array([end_id], "<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 40
    pieces: list[tuple] = []
    documents = 0

    def packed() -> pa.RecordBatch:
        nonlocal next_id
        windows, offsets, used = best_fit([p[2] for p in pieces], capacity)
        columns = [list(c) for c in zip(*pieces, strict=True)] or [[]] * 5
        columns += [[next_id + w for w in windows], offsets]
        next_id += used
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), cache.encode_all(batch["text"]), strict=True):
            ids += end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                piece = ids[4 * start:4 * (start + capacity)]
                pieces.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            documents += 1
            if documents == PACKED_TOGETHER:
                yield packed()
                pieces, documents = [], 0
        pa.default_memory_pool().release_unused()  # else an idle worker keeps some 100 MB
    yield packed()


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, cached_words: int = MAX_WORDS) -> DataFrame:
    """One row per piece of a document: where its token ids start and where they are placed.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. ``tokenizer`` is a vocabulary file that
    every executor can read. Each document ends with ``end_id``; a null or empty text is
    that id alone. Repeated rows and rows without ``doc_id`` are packed like any other.
    Python workers keep the ids of up to ``cached_words`` words, about 200 bytes each.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _pack(batches, tokenizer, capacity, end_id, cached_words), _SCHEMA)


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_input(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))
