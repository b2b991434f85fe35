"""Spelling variants of the words of a corpus, found through pivotal grams.

Two words are near if they differ by one letter that is inserted, deleted or replaced. One
such change touches at most one of two disjoint bigrams. So two disjoint bigrams of a word,
its pivots, are looked up among the bigrams of other words, and one is found if the words are
near. Only each word's rarest bigrams have to be indexed, since the pivots are chosen among
them: dynamic programming picks the two disjoint ones that are rarest together.

A shared bigram stands at the same position counted from the start if the change lies behind
it, and from the end if the change lies before it. The text on its other side is then equal,
and so is one half of the text on the change's side. The index asks for both, so that a
bigram which many words share leads to few of them. A direct comparison decides about each
pair that is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input, stored
from ordersight.llm.words import text_slices

LETTERS = "A-Za-zÀ-ÿ"
RUNS = re.compile(f"[{LETTERS}]+")
# Only these letters are lower-cased.
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Distinct runs that a task counts before it hands them on.
COUNTED_TOGETHER = 300_000
# Bigrams of a word among which two disjoint ones can always be found.
PREFIX = 3
PRIME = (1 << 61) - 1


def lower_case(run: str) -> str:
    return run.lower() if run.isascii() else run.translate(LOWER)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for run, n in counts.items():
            words[lower_case(run)] += n
        counts.clear()
        return pa.record_batch({"word": pa.array(list(words), pa.string()), "n": pa.array(list(words.values()), pa.int64())})

    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            for text in texts:
                counts.update(RUNS.findall(text.as_py()))
                if len(counts) > COUNTED_TOGETHER:
                    yield rows()
    yield rows()


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: every run of letters in ``documents(text)``, A-Z lower-cased, and how often it occurs."""
    return documents.select(F.col("text").cast("string")).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(starts: list[int], costs: list[int]) -> tuple[int, int]:
    """The two disjoint bigrams with the smallest total cost; ``starts`` are in order and at least three.

    Going through the word, the best bigram that ended before the current one is known.
    """
    best, chosen = None, (starts[0], starts[-1])
    ended, waiting = None, []  # the cheapest bigram that has ended, and those that have not
    for start, cost in zip(starts, costs, strict=True):
        while waiting and waiting[0][1] + 2 <= start:
            ended = min(ended or waiting[0], waiting[0])
            waiting.pop(0)
        if ended and (best is None or ended[0] + cost < best):
            best, chosen = ended[0] + cost, (ended[1], start)
        waiting.append((cost, start))
    return chosen


def _hashes(word: str) -> list[int]:
    """Hashes of the beginnings of a word, by their length."""
    return list(accumulate(map(ord, word), lambda text, letter: (text * 1_000_003 + letter) % PRIME, initial=1))


def _entries(ahead: list[int], back: list[int], at: int, length: int) -> Iterator[int]:
    """Keys of the words of ``length`` letters that share the bigram ``at`` and all before it, and half of what follows.

    ``ahead`` and ``back`` hash the beginnings of the word and of its reverse.
    """
    rest = length - at - 2
    if rest >= 0:
        half = min(rest // 2, len(ahead) - at - 3)
        yield hash((at, length, ahead[at + 2 + half]))
        yield hash((at, length, ahead[at + 2], back[min(rest - rest // 2, len(back) - 1)]))


def indexed(word: str, frequency: dict[str, int]) -> Iterator[tuple[bool, int]]:
    """Index entries of a word: whether it looks for others there, and the key.

    All bigrams as rare as the third rarest are indexed, and the pivots are looked up for words
    of about the same length.
    """
    size = len(word)
    grams = [(frequency[word[i:i + 2]], word[i:i + 2], i) for i in range(size - 1)]
    limit = sorted(grams)[PREFIX - 1][:2]
    prefix = [gram for gram in grams if gram[:2] <= limit]
    chosen = pivots([i for *_, i in prefix], [n for n, *_ in prefix])
    from_start, from_end = _hashes(word), _hashes(word[::-1])
    for asks, places, lengths in ((False, [i for *_, i in prefix], (size,)), (True, chosen, (size - 1, size, size + 1))):
        for i in places:
            for length in lengths:
                yield from ((asks, key) for key in _entries(from_start, from_end, i, length))
                yield from ((asks, ~key) for key in _entries(from_end, from_start, size - i - 2, length))


def _index(batches: Iterator[pa.RecordBatch], frequency: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            entries = [(i, *entry) for i, word in zip(part["id"].to_pylist(), part["word"].to_pylist(), strict=True)
                       for entry in indexed(word, frequency)]
            columns = zip(*entries, strict=True) if entries else [()] * 3
            kinds = {"id": pa.int64(), "asks": pa.bool_(), "key": pa.int64()}
            yield pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns, strict=True)})


def near_words(words: DataFrame) -> DataFrame:
    """``(left, right)``: the ids of each pair of ``words(id, word)`` that differ by one letter, once.

    Words are distinct and have at least four letters.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    # At most 90 x 90 bigrams of the letters that words are made of.
    frequency = {gram: n for gram, n in grams.groupBy("gram").count().collect()}
    index = stored(words.select("id", "word").mapInArrow(lambda batches: _index(batches, frequency), "id long, asks boolean, key long"), "grams")
    asking, answering = index.where("asks").select("key", F.col("id").alias("a")), index.where("not asks").select("key", F.col("id").alias("b"))
    pairs = asking.join(answering, "key").where("a <> b").select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")).distinct()
    spelled = lambda side: words.select(F.col("id").alias(side), F.col("word").alias(f"{side}_word"))
    return pairs.join(spelled("left"), "left").join(spelled("right"), "right").where(
        F.levenshtein("left_word", "right_word", 1) == 1).select("left", "right")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following the forms ends.

    Each pass doubles the steps behind a root. Counts grow with every step, so there are no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, letters: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``documents(text)``.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``letters`` (four or more)
    letters and ``occurrences`` occurrences (``n``). ``n_near`` counts the words that differ by one
    inserted, deleted or replaced letter. A word's ``form`` is the most frequent of these, the
    first in code-point order among equals, if it occurs at least ``ratio`` times as often as
    the word; else null, as is ``form_n``, the form's ``n``. ``root`` is where following the forms ends.
    Null texts have no words; repeated rows count each time; other columns are ignored.
    """
    if letters < 4:
        raise ValueError("words of fewer than four letters have no two disjoint bigrams")
    frequent = word_counts(documents).where((F.length("word") >= letters) & (F.col("n") >= occurrences))
    words = stored(frequent.withColumn("id", F.monotonically_increasing_id()), "words")
    ends = F.array(F.struct(F.col("left").alias("id"), F.col("right").alias("near")), F.struct(F.col("right").alias("id"), F.col("left").alias("near")))
    near = near_words(words).select(F.inline(ends)).join(words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("rank"), "word", "n").alias("form")), "near")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min("form").alias("best"))
    is_form = F.col("best.n") >= ratio * F.col("n")
    judged = stored(words.join(best, "id", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequent words of all documents with their usual forms."""
    return spelling_variants(read_input(spark, base_dir, "documents"))
