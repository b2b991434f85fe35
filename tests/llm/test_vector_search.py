"""The vector search on made-up vectors, against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordersight.llm.vector_search import largest_products, nearest_embeddings_job, query_groups, whole_components


def by_hand(vectors: dict[int, list[int]], count: int) -> list[tuple]:
    found = []
    for query in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:count])]
    return sorted(found)


@pytest.mark.parametrize("spread,group,block", [(5, 4096, 16384), (400, 7, 50)])
def test_matches_all_products(spark, spread, group, block):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-spread, spread + 1, (12, 6))
    vectors = {i: [int(x) for x in centres[i % 12] + draw.integers(-3, 4, 6)] for i in range(900)}
    vectors |= {1000 + i: vectors[3] for i in range(200)} | {2000: [0] * 6, 2001: [1, 2], -40: [9, 0, 0, 0, 0, -1]}
    rows = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + [(None, [1] * 6, 1), (5000, None, 1), (5020, [1, None], 1)],
                                 "vec_id long, vector array<long>, cell int")
    padded = {i: v + [0] * (6 - len(v)) for i, v in vectors.items()}
    got = largest_products(rows.repartition(5).unionByName(rows), "vec_id % 20 = 0", 20, group, block)
    assert sorted(map(tuple, got.collect())) == by_hand(padded, 20)


def test_few_and_huge_vectors(spark):
    huge = 1 << 62
    rows = spark.createDataFrame([(0, [huge, 1]), (1, [huge, 0]), (2, [-huge, 0]), (3, [0, 3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, largest_products(rows, "vec_id % 20 = 0").collect())) == [
        (0, 1, 1, (1 << 63) - 1), (0, 2, 3, 3), (0, 3, 2, -(1 << 63))]
    assert largest_products(rows.limit(0), "vec_id % 20 = 0").collect() == []
    assert largest_products(rows.where("vec_id = 0"), "vec_id % 20 = 0").collect() == []


def test_odd_embeddings(spark, odd):
    rows = whole_components(spark.read.parquet(f"{odd}/embeddings.parquet")).collect()
    vectors = {r.vec_id: r.vector for r in rows if r.vector is not None}
    assert sorted(map(tuple, nearest_embeddings_job(spark, odd).collect())) == by_hand(vectors, 20)
    values = spark.createDataFrame([(1, [0.99, -0.001]), (2, [math.nan]), (3, [math.inf]), (4, [None])], "vec_id long, embedding array<float>")
    assert [r.vector for r in whole_components(values).orderBy("vec_id").collect()] == [[63, -1], None, None, None]


def test_groups_hold_neighbouring_cells():
    pivots = np.array([[0.0], [100.0], [1.0], [101.0]])
    groups, blocks = query_groups(pivots, np.array([3, 3, 3, 25]), 10)
    assert groups[0] == groups[2] and blocks.tolist() == [1, 1, 1, 3]
    ranges = [set(range(g, g + b)) for g, b in zip(groups, blocks)]
    assert not ranges[3] & (ranges[0] | ranges[1] | ranges[2])
