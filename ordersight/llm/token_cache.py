"""Token ids of whole texts, encoded word by word through a bounded cache.

A tokenizer never joins text across a blank, so a word has the same ids wherever it
stands. Each Python worker keeps the ids of the words it met and encodes only new ones.
Texts are taken in slices of many documents: Arrow finds the distinct words of a slice, each
is looked up once, and the ids are gathered by the words' numbers. New words go to the
tokenizer in strings of some dozens, which costs less than a call or an entry for each; marks
inside the vocabulary show where a word's ids begin or end.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersight.llm.words import text_slices

# Words kept per worker, about 200 bytes each. A full cache starts anew with the third of its words
# that it met first, which are mostly the frequent ones.
MAX_WORDS = 600_000
# New words in one string. In longer strings each word costs the tokenizer more.
WORDS_TOGETHER = 32
# What byte-level vocabularies write for a blank and a line end, and others at the end of a run of letters or signs.
BLANK, LINE_END, END_OF_RUN = "\u0120", "\u010a", "</w>"
# White space other than blanks and line ends; none lies beyond U+3000.
_UNUSUAL = "[" + "".join(f"\\x{{{i:x}}}" for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n") + "]"
# Where blanks count: white space at either end of a text, and runs of it.
_RUNS = r"\A[ \n]|[ \n][ \n]|[ \n]\z"


class TokenCache:
    """``encode(text)`` and ``encode_all(texts)`` give the ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.max_words = max_words
        # Some vocabularies drop blanks, others keep the blank before a word in its first token.
        self.keeps_blanks = self._ids([" a"]) != self._ids(["a"])
        # Texts to be encoded whole.
        self.irregular = f"{_UNUSUAL}|{_RUNS}" if self.keeps_blanks else _UNUSUAL
        self.line_end = len(self._ids(["\n"])[0])
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[[i for t, i in vocabulary.items() if (t.startswith((BLANK, LINE_END)) if self.keeps_blanks else t.endswith(END_OF_RUN))]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        ids, = self.encode_all(pa.array([text], pa.large_string()))
        return ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; null is empty."""
        for _, part in text_slices(texts):
            irregular = pc.match_substring_regex(part, self.irregular)
            whole = iter(self._ids(part.filter(irregular).to_pylist()))
            by_words = self._by_words(part.filter(pc.invert(irregular)))
            for is_irregular in irregular.to_pylist():
                yield next(whole if is_irregular else by_words)

    def _by_words(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        if self.keeps_blanks:
            # A line end before each text makes its first word like that of any line. Its id is left out below.
            lines = pc.replace_substring(texts, "\n", " \n")
            words = pc.split_pattern(pc.binary_join_element_wise(pa.scalar("\n", lines.type), lines, pa.scalar("", lines.type)), " ")
        else:
            words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        ids = pa.array(self._known(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(numbered.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist() if len(ids) else []
        data, first = data.to_pybytes() if data else b"", self.line_end if self.keeps_blanks else 0
        return (data[a + first:b] for a, b in itertools.pairwise(bounds))

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        found = list(map(self.words.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            self._learn([words[i] for i in new])
            for i in new:
                found[i] = self.words[words[i]]
        return found

    def _marks(self, word: str) -> int:
        """How many marked tokens a word has at least; 0 if it has to be encoded by itself."""
        if self.keeps_blanks or word.isalpha():
            return 1
        return 2 * (word[:-1].isalpha() and word[-1] in ".,;:!?")

    def _learn(self, words: list[str]) -> None:
        """Encode distinct words that the cache does not hold, and keep them."""
        if len(self.words) > self.max_words:
            self.words = dict(itertools.islice(self.words.items(), self.max_words // 3))
        texts, between = ([w if w[0] == "\n" else " " + w for w in words], "") if self.keeps_blanks else (words, " ")
        marks = list(map(self._marks, words))
        joined, alone = [i for i, m in enumerate(marks) if m], [i for i, m in enumerate(marks) if not m]
        groups = [joined[i:i + WORDS_TOGETHER] for i in range(0, len(joined), WORDS_TOGETHER)]
        for group, ids in zip(groups, self._ids([between.join([texts[i] for i in group]) for group in groups]), strict=True):
            places, last = 4 * np.flatnonzero(self.marked[np.frombuffer(ids, "<u4")]), np.cumsum([marks[i] for i in group]) - 1
            if len(places) != last[-1] + 1:  # some word has more marks than expected
                alone += group
                continue
            bounds = [*places.tolist(), len(ids)] if self.keeps_blanks else [0, *(places[last] + 4).tolist()]
            self.words.update(zip([words[i] for i in group], [ids[a:b] for a, b in itertools.pairwise(bounds)], strict=True))
        self.words.update(zip([words[i] for i in alone], self._ids([texts[i] for i in alone]), strict=True))


@functools.cache
def token_cache(path: str, max_words: int = MAX_WORDS) -> TokenCache:
    """The worker's cache for one vocabulary file. It stays in memory while the worker is idle."""
    return TokenCache(path, max_words)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
