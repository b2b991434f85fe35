"""Word and word-shingle hashes of Arrow text columns, computed in numpy.

Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage
return; A-Z count as a-z. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in slices of about this size, which bounds the working arrays.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random_words(first: int, count: int) -> np.ndarray:
    steps = np.arange(first + 1, first + count + 1, dtype=np.uint64)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = _random_words(0, 256)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_IS_SPACE] = 0
_PLACE = _random_words(1 << 20, 4096) | np.uint64(1)
_ORDER = _random_words(1 << 30, 64) | np.uint64(1)


def _places(count: int) -> np.ndarray:
    return _PLACE if count <= len(_PLACE) else _random_words(1 << 20, count) | np.uint64(1)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``(index of the first text, texts)`` in slices of about ``SLICE_BYTES``; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()  # else an idle worker keeps some 100 MB


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one entry more than texts)."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    space = _IS_SPACE[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = ends[:-1][ends[:-1] < len(raw)]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(raw), dtype=np.int64)
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    place[space] = 0
    hashes = mix(np.add.reduceat(_VALUE[raw] * _places(int(place.max()) + 1)[place], starts))
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """``(index, sorted distinct shingle hashes)`` of each text.

    A text of fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for first, part in text_slices(texts):
        hashes, bounds = word_hashes(part)
        count = len(hashes) - width + 1
        if count > 0:
            joined = np.zeros(count, np.uint64)
            for i in range(width):
                joined += hashes[i:i + count] * _ORDER[i]
            joined = mix(joined)
        for i in range(len(part)):
            start, end = bounds[i], bounds[i + 1]
            if end - start >= width:
                yield first + i, np.unique(joined[start:end - width + 1])
            elif end > start:
                whole = (hashes[start:end] * _ORDER[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
                yield first + i, mix(np.array([whole], np.uint64))
            else:
                yield first + i, np.zeros(0, np.uint64)
