"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest pivots, a few reference vectors, in order. Inverted
lists hold the vectors of each label and pivot. Vectors that share enough pivots are
candidates, and their cosine in double precision decides. A pair is looked at in the list of
its first shared pivot only, so links can be counted where they are found; what leaves a
task is a count per vector and links that connect each group, never all pairs. Exact copies
are folded into one vector that counts as many, however often a vector is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.components import components
from ordersight.llm.storage import read_input, stored

# Pivots: the square root of the number of vectors, within these bounds.
PIVOTS = (128, 2048)
# Vectors per pivot from which pivots are chosen, and the cosine from which two are too close to both serve.
SAMPLE_PER_PIVOT, PIVOT_COSINE = 8, 0.8
NEAREST = 8
SHARED = 2
# A longer list is split into blocks, and every pair of blocks is a task of its own.
BLOCK = 4096
ROWS_AT_ONCE = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of the sample, in order, that are not close to an earlier choice.

    A group of copies, however large, so provides one pivot.
    """
    chosen: list[np.ndarray] = []
    for vector in _unit(sample):
        if not chosen or (np.array(chosen) @ vector).max() < PIVOT_COSINE:
            chosen.append(vector)
        if len(chosen) == count:
            break
    return np.array(chosen)


def _describe(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["dimension"].to_numpy()
        for dimension in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dimension))
            own = pivots[int(dimension)]
            near = np.argsort(-(_unit(_matrix(part["embedding"], dimension)) @ own.T), axis=1, kind="stable")[:, :NEAREST]
            width = near.shape[1]
            nearest = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * width), pa.array(near.astype(np.int32).ravel()))
            yield pa.record_batch([*part.columns, nearest], names=[*part.schema.names, "nearest"])


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that links reach, for each index."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _links(table: pa.Table, cosine: float, needed: int) -> pa.Table:
    """Link counts and connecting links of one list, or of one pair of its blocks."""
    ids, pivot = table["vec_id"].to_numpy(), table["pivot"][0].as_py()
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    vectors = _unit(_matrix(table["embedding"], table["dimension"][0].as_py()))
    nearest = _matrix(table["nearest"], len(table["nearest"][0]))
    columns, places = np.unique(nearest, return_inverse=True)
    has = np.zeros((len(ids), len(columns)), np.float32)
    np.put_along_axis(has, places.reshape(nearest.shape), 1, axis=1)
    earlier = has[:, columns < pivot]
    block = table["block"].to_numpy()
    copies = table["copies"].to_numpy().astype(np.float64)
    counts, lefts, rights = np.zeros(len(ids)), [], []
    for at in range(0, len(ids), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        linked = has[rows] @ has.T >= needed
        linked &= earlier[rows] @ earlier.T == 0
        linked &= vectors[rows] @ vectors.T >= cosine
        if first == second:
            linked &= np.arange(len(ids)) > np.arange(len(ids))[rows, None]
        else:
            linked &= (block[rows, None] == first) & (block == second)
        weights = linked.astype(np.float64)
        counts[rows] += weights @ copies
        counts += copies[rows] @ weights
        left, right = np.nonzero(linked)
        if len(left):
            roots = _roots(len(ids), left + at, right)
            moved = np.flatnonzero(roots != np.arange(len(ids)))
            lefts.append(moved)
            rights.append(roots[moved])
    found = np.flatnonzero(counts)
    left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (lefts, rights))
    if len(left):
        roots = _roots(len(ids), left, right)
        left = np.flatnonzero(roots != np.arange(len(ids)))
        right = roots[left]
    return pa.table({
        "left": np.concatenate([ids[found], ids[left]]),
        "right": pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(ids[right], pa.int64())]),
        "n_links": np.concatenate([counts[found], np.zeros(len(left))]).astype(np.int64),
    })


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93, shared: int = SHARED) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings(vec_id, embedding, label)``.

    Vectors link when their labels are equal and not null, they have the same length and
    their cosine is at least ``cosine``; ``shared`` is how many of their nearest pivots they
    must have in common to be compared. ``component_id`` is the smallest ``vec_id`` that
    links reach and ``kept`` marks the vector of that id. Null and zero vectors, vectors with
    null or non-finite components and rows without ``vec_id`` link with nothing. Rows that
    repeat a ``vec_id`` count as one vector, the first in order of label and content, and
    each gets its result.
    """
    everything = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = everything.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
                             & F.exists("embedding", lambda x: x != 0))
    vectors = valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*", F.size("row.embedding").alias("dimension"))
    content = ["content", "content_again"]  # 128 bits that tell different vectors apart
    every = stored(vectors.withColumns(dict(zip(content, (F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")), strict=True))), "vectors")
    vectors = stored(every.groupBy(*content).agg(
        F.min(F.struct("vec_id", "label", "embedding", "dimension")).alias("row"), F.count("*").alias("copies")
    ).select("row.*", "copies", *content), "distinct-vectors")
    pivots = {}
    for dimension, count in vectors.groupBy("dimension").count().collect():
        wanted = min(max(math.isqrt(count), PIVOTS[0]), PIVOTS[1])
        sample = (vectors.where(F.col("dimension") == dimension).orderBy(F.xxhash64("vec_id"), "vec_id")
                  .limit(wanted * SAMPLE_PER_PIVOT).select("embedding").toArrow())
        pivots[dimension] = choose_pivots(_matrix(sample["embedding"], dimension), wanted)
    vectors_only = vectors.drop(*content)
    described = vectors_only.mapInArrow(
        lambda batches: _describe(batches, pivots),
        f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in vectors_only.schema)}, nearest array<int>")
    listed = stored(described, "described").withColumn("pivot", F.explode("nearest"))
    place = ["label", "dimension", "pivot"]
    blocks = listed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (
        listed.join(blocks, place).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    )
    # A vector shares all pivots it has with itself, so a description of one pivot asks for one.
    needed = min([shared, *(len(p) for p in pivots.values())])
    found = stored(
        dealt.drop("blocks", "other").groupBy(*place, "first", "second").applyInArrow(
            lambda table: _links(table, cosine, needed), "left long, right long, n_links long"), "vector-links"
    )
    counts = found.where("right is null").groupBy(F.col("left").alias("vec_id")).agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("right is not null").select("left", "right")).withColumnRenamed("node", "vec_id")
    results = stored(vectors.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        *content, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    ), "vector-groups")
    members = every.select("vec_id", *content).join(results, content).drop(*content)
    component = F.coalesce("component", "vec_id")
    return everything.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def similar_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return similar_vectors(read_input(spark, base_dir, "embeddings"))
