"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Every vector gets one more component that brings all of them to the same length, and queries
a zero. The nearest vector by distance is then the one with the largest inner product, so the
triangle inequality can rule vectors out.

Queries and vectors belong to the cell of their nearest pivot. A summary of each cell, the
smallest distances from its vectors to the pivot, bounds how far away a query's last result
can be. The bounds of a group of neighbouring queries say which distances from each pivot
matter to it, and only vectors at such distances are copied to the group. There they are
compared in blocks, and the best results of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input, stored

# Cells: about the square root of the number of vectors, within these bounds.
PIVOTS = (16, 256)
# Queries of a group, vectors of a block, and queries that are compared with a block at once.
GROUP_QUERIES, BLOCK_VECTORS, ROWS_AT_ONCE = 4096, 16384, 256
# Room for rounding when distances are compared with bounds, as a share of the vectors' length.
SLACK = 1e-6
# Doubles hold whole numbers up to here exactly.
_EXACT = float(1 << 53)
_LONG = np.iinfo(np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lengthened(vectors: np.ndarray, length: float | None) -> np.ndarray:
    """``vectors`` with a last component that gives each the ``length``; a zero for queries."""
    vectors = vectors.astype(np.float64)
    rest = 0 if length is None else np.sqrt(np.maximum(length ** 2 - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, np.broadcast_to(rest, len(vectors))])


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors * vectors).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _in_cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, length: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = _distances(_lengthened(_matrix(batch["vector"]), length), pivots)
        yield pa.record_batch([*batch.columns, pa.array(distances.argmin(axis=1)), pa.array(distances.min(axis=1))],
                              names=[*batch.schema.names, "cell", "distance"])


def _reaches(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, groups: np.ndarray, blocks: np.ndarray,
             near: tuple[np.ndarray, np.ndarray], count: int, slack: float) -> Iterator[pa.RecordBatch]:
    """The group of each query, and the distances from each pivot at which its results can lie.

    ``near`` has the cells and distances of the vectors nearest to their pivots.
    """
    cells, distances = near
    for batch in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)):
        own = _distances(_lengthened(_matrix(batch["vector"]), None), pivots)
        # A vector is at most as far away as its pivot and its way from there; ``count`` of them bound the last result.
        most = own[:, cells] + distances
        bound = np.partition(most, count - 1, axis=1)[:, count - 1] if len(cells) >= count else np.full(len(batch), np.inf)
        home = own.argmin(axis=1)
        group = groups[home] + batch["vec_id"].to_numpy() % blocks[home]
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "vector": batch["vector"], "query_group": group,
            "low": pa.FixedSizeListArray.from_arrays((own - bound[:, None] - slack).ravel(), len(pivots)).cast(pa.list_(pa.float64())),
            "high": pa.FixedSizeListArray.from_arrays((own + bound[:, None] + slack).ravel(), len(pivots)).cast(pa.list_(pa.float64())),
        })


def query_groups(pivots: np.ndarray, queries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each cell, given its number of ``queries``.

    Cells are walked from neighbour to neighbour and share a group while they fit; a cell
    with more than ``size`` queries is split over several groups.
    """
    groups, blocks = np.zeros(len(pivots), np.int64), np.maximum(1, -(-queries // size))
    apart = _distances(pivots, pivots)
    cell, left, group, held = 0, set(range(1, len(pivots))), 0, 0
    while True:
        if held and held + queries[cell] > size:
            group, held = group + 1, 0
        groups[cell] = group
        held += queries[cell]
        if blocks[cell] > 1:
            group, held = group + blocks[cell], 0
        if not left:
            return groups, blocks
        cell = min(left, key=lambda other: apart[cell, other])
        left.remove(cell)


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; those beyond the range of a long are its nearest end."""
    most = np.abs(queries.astype(np.float64)).max(initial=0) * np.abs(vectors.astype(np.float64)).max(initial=0) * queries.shape[1]
    if most < _EXACT:
        return queries.astype(np.float64) @ vectors.astype(np.float64).T
    return np.clip(queries.astype(object) @ vectors.astype(object).T, _LONG.min, _LONG.max)


def _best(table: pa.Table, count: int) -> pa.Table:
    """The best results of one group of queries in one block of vectors."""
    table = table.sort_by("vec_id")
    is_query = table["is_query"].to_numpy()
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"])
    queries, others = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    found: list[tuple] = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(queries), ROWS_AT_ONCE):
        rows = queries[at:at + ROWS_AT_ONCE]
        for query, scores in zip(ids[rows], exact_products(vectors[rows], vectors[others]), strict=True):
            own = np.flatnonzero(ids[others] != query)
            scores = scores[own]
            if len(own) > count:
                last = np.partition(scores, len(scores) - count)[len(scores) - count]
                above, ties = np.flatnonzero(scores > last), np.flatnonzero(scores == last)
                kept = np.concatenate([above, ties[:count - len(above)]])  # ties are in order of vec_id
                own, scores = own[kept], scores[kept]
            found.append((np.full(len(own), query), ids[others[own]], scores.astype(np.int64)))
    query_ids, vec_ids, scores = (np.concatenate(column) for column in zip(*found, strict=True))
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def largest_products(vectors: DataFrame, is_query: str, count: int = 20, group_queries: int = GROUP_QUERIES,
                     block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query, the ``count`` vectors with the largest inner products.

    ``vectors(vec_id, vector array<long>)`` holds whole numbers, and the SQL condition
    ``is_query`` on ``vec_id`` names the queries. A query isn't a result of its own. Ties go to
    the smaller ``vec_id``; a query with fewer others gets them all. Null vectors, vectors with
    null components and rows without ``vec_id`` take no part. Shorter vectors count as
    continued by zeros. Of rows that repeat a ``vec_id`` one counts, the first in order of its
    components. Scores beyond the range of a long are its nearest end.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = stored(vectors.where(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector")), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest, size = rows.agg(F.count("*"), F.sqrt(F.max(norm)), F.max(F.size("vector"))).first()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size, slack = max(size, 1), SLACK * max(longest, 1.0)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    wanted = min(max(int(total ** 0.5), PIVOTS[0]), PIVOTS[1])
    # The first vectors in order of a hash, each content once, so that copies don't all become pivots.
    sample = rows.select("vector", F.xxhash64("vector").alias("place")).distinct().orderBy("place").limit(wanted)
    pivots = _lengthened(_matrix(sample.select("vector").toArrow()["vector"]), longest)

    cells = stored(rows.mapInArrow(lambda batches: _in_cells(batches, pivots, longest),
                                   "vec_id long, vector array<long>, cell long, distance double"), "cells")
    nearest_first = Window.partitionBy("cell").orderBy("distance", "vec_id")
    near = cells.select("cell", "distance", "vec_id").withColumn("place", F.row_number().over(nearest_first)).where(
        F.col("place") <= count + 1).select("cell", "distance").toArrow()  # one more, as a query may be among them
    summary = near["cell"].to_numpy(), near["distance"].to_numpy()

    queries = rows.where(is_query)
    homes = np.zeros(len(pivots), np.int64)
    for cell, number in cells.where(is_query).groupBy("cell").count().collect():
        homes[cell] = number
    groups, blocks = query_groups(pivots, homes, group_queries)
    reaching = stored(queries.mapInArrow(
        lambda batches: _reaches(batches, pivots, groups, blocks, summary, count + 1, slack),
        "vec_id long, vector array<long>, query_group long, low array<double>, high array<double>"), "queries")
    reaches = reaching.select("query_group", F.posexplode(F.arrays_zip("low", "high")).alias("cell", "reach")).groupBy("cell", "query_group").agg(
        F.min("reach.low").alias("low"), F.max("reach.high").alias("high"))

    number = -(-total // block_vectors)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(number))
    needed = cells.join(reaches, "cell").where("distance between low and high").select(
        "query_group", block.alias("block"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asking = reaching.select(
        "query_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))).alias("block"),
        F.lit(True).alias("is_query"), "vec_id", "vector")
    found = needed.unionByName(asking).groupBy("query_group", "block").applyInArrow(
        lambda table: _best(table, count), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def whole_components(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with each component times ``scale`` rounded down; null where one is null or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).alias("vector"))


def nearest_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    return largest_products(whole_components(read_input(spark, base_dir, "embeddings")), "vec_id % 20 = 0")
