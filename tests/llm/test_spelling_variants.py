"""Spelling variants of made-up words, against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ordersight.llm.spelling_variants import pivots, spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def by_hand(texts: list[str | None]) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if differ_by_one(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    found = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw, found = random.Random(5), []
    for _ in range(60):
        word = "".join(draw.choices("abcé", k=draw.randint(5, 9)))
        n = 2000
        while n >= 5:  # a chain of misspelled forms, each rarer than the one before
            found += [word] * n
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abcÉ") + word[at:], word[:at] + "x" + word[at + 1:]])
            n //= draw.choice([3, 5, 6, 7])
    found += ["Colour"] * 30 + ["COLOUR"] * 5 + ["color"] * 9 + ["colours"] * 6 + ["ÉCLAIR"] * 5 + ["éclair"] * 25 + ["y" * 20_000] * 5 + ["y" * 20_001] * 25
    draw.shuffle(found)
    return [" ".join(found[i:i + 50]) for i in range(0, len(found), 50)] + [None, "", "1234 !?", "Étude-études;étude"]


def test_matches_every_word_compared_with_every_other(spark, texts):
    rows = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, id int")
    found = spelling_variants(rows.repartition(4)).collect()
    expected = by_hand(texts)
    assert sorted(map(tuple, found), key=str) == expected
    assert any(form and form != root for _, form, root, *_ in expected)  # there are chains


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_pivots_are_the_cheapest_disjoint_bigrams():
    draw = random.Random(3)
    for _ in range(300):
        starts = sorted(draw.sample(range(9), draw.randint(3, 8)))
        costs = [draw.randint(1, 20) for _ in starts]
        cost = dict(zip(starts, costs))
        a, b = pivots(starts, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(starts, 2) if y - x >= 2)
