"""Similarity join of documents on word shingles by vertical partitioning.

All shingles have one global order, which is cut into fragments. Documents meet only
inside a fragment, where they share a shingle of their prefixes: the first shingles in the
global order, of which two documents as similar as asked for must share one. The overlap
of a candidate pair is then counted per fragment and summed.

Very common shingles come last in the order, so that a passage which thousands of
documents repeat does not make them candidates of each other. Equal shingle sets count as
one node throughout. Of the documents that share a shingle, only the few most typical ones,
whose shingles are the most common, are paired with all others at first; the rest are paired
later, and only where their groups are still apart. A typical text is the one that all near
copies were made from or close to it, and so links with copies that differ too much from
each other. A group of n near copies so costs a few n pairs instead of its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import bloom
from ordersight.llm.components import components
from ordersight.llm.storage import read_input, stored
from ordersight.llm.words import shingle_sets

# Documents of a shared shingle that are paired with all others in the first pass.
LEADERS = 8
# A shingle counts as common from this many documents in one block of documents on. Of one that is
# spread thinly over n blocks, some block holds two documents once there are a few times the root of n.
COMMON_IN_BLOCK = 2
BLOCK_SHINGLES = 1 << 21
# The most common shingles that are moved to the end of the order: a table of 8 MB. The
# shingles beyond it are rarer than one document in so many shingles of the corpus.
MAX_COMMON = 1 << 19
# Prefix shingles per fragment, which one task holds in memory, and pairs that it holds before repeated ones go.
FRAGMENT_SHINGLES = 1 << 18
HELD_PAIRS = 1 << 20
# Fragments in which the overlaps of candidate pairs are counted.
OVERLAP_FRAGMENTS = 4


def _node(shingles: np.ndarray) -> int:
    """One number per distinct shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row per document, then rows of shingles that many documents of this block have."""
    seen: set[int] = set()
    block: list[np.ndarray] = []
    held = 0

    def common() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *block]), return_counts=True)
        found = counts >= COMMON_IN_BLOCK
        return pa.record_batch({
            "is_document": pa.array(np.zeros(found.sum(), bool)), "doc_id": pa.nulls(found.sum(), pa.int64()),
            "node": values[found].view(np.int64), "n_shingles": counts[found],
        })

    for batch in batches:
        nodes, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for i, shingles in shingle_sets(batch["text"], width):
            nodes[i], sizes[i] = _node(shingles), len(shingles)
            if nodes[i] not in seen:
                seen.add(int(nodes[i]))
                block.append(shingles)
                held += len(shingles)
            if held >= BLOCK_SHINGLES:
                yield common()
                block, held, seen = [], 0, set()
        yield pa.record_batch({
            "is_document": pa.array(np.ones(len(batch), bool)), "doc_id": batch["doc_id"].cast(pa.int64()),
            "node": nodes, "n_shingles": sizes,
        })
    yield common()


class _Order:
    """The global order: shingles by how common they are, then by hash."""

    def __init__(self, common: pa.Table):
        shingles, counts = common["node"].to_numpy().view(np.uint64), common["count"].to_numpy()
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]

    def prefix(self, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, float]:
        """The shingles of which another set must hold one to be ``percent`` similar, and how common all are on average."""
        length = len(shingles) - -(-percent * len(shingles) // 100) + 1
        typical = 0.0
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            known = self.shingles[at] == shingles
            if known.any():
                counts = np.where(known, self.counts[at], 0)
                typical = counts.mean()
                shingles = shingles[np.lexsort((shingles, counts))]
        return shingles[:length], typical


def _fragment_of(shingles: np.ndarray, fragments: int) -> np.ndarray:
    return ((shingles >> np.uint64(40)) * np.uint64(fragments)) >> np.uint64(24)


_PREFIX_COLUMNS = ("nodes", "sizes", "typical", "shingles", "left")


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, order: _Order,
              fragments: int) -> Iterator[pa.RecordBatch]:
    """One row per fragment and batch, with the prefix shingles that fall in it.

    ``left`` is how many shingles a document has from this one on in the global order.
    """
    for batch in batches:
        nodes, sizes, typical, keys = [], [], [], []
        seen: set[int] = set()
        for _, shingles in shingle_sets(batch["text"], width):
            node = _node(shingles)
            if len(shingles) and node not in seen:
                seen.add(node)
                nodes.append(node)
                sizes.append(len(shingles))
                prefix, common = order.prefix(shingles, percent)
                keys.append(prefix)
                typical.append(common)
        if not nodes:
            continue
        counts = np.array([len(k) for k in keys])
        flat = np.concatenate(keys)
        owner = np.repeat(np.arange(len(nodes)), counts)
        left = np.repeat(np.cumsum(counts) - counts + sizes, counts) - np.arange(len(flat))
        fragment = _fragment_of(flat, fragments)
        by_fragment = np.argsort(fragment, kind="stable")
        found, starts = np.unique(fragment[by_fragment], return_index=True)
        node, size, common = np.array(nodes, np.int64), np.array(sizes, np.int32), np.array(typical, np.float32)
        rows = []
        for part in np.split(by_fragment, starts[1:]):
            own = owner[part]
            rows.append((node[own].tobytes(), size[own].tobytes(), common[own].tobytes(), flat[part].tobytes(),
                         left[part].astype(np.int32).tobytes()))
        columns = {name: pa.array(values, pa.binary()) for name, values in zip(_PREFIX_COLUMNS, zip(*rows, strict=True), strict=True)}
        yield pa.record_batch({"fragment": found.astype(np.int64)} | columns)


def _flat(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _can_link(sizes: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether rows ``a`` and ``b`` can be similar enough if this is the first shingle that they share.

    They then share no more shingles than either has left. A similar pair passes at its
    first shared shingle; that it may fail at later ones loses nothing.
    """
    return (100 + percent) * np.minimum(left[a], left[b]).astype(np.int64) >= percent * (sizes[a].astype(np.int64) + sizes[b])


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indices of one of each pair."""
    order = np.lexsort((right, left))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (left[order][1:] != left[order][:-1]) | (right[order][1:] != right[order][:-1])
    return order[fresh]


_MEETINGS = "shingle long, shingles_left int, left long, left_size int, right long, right_size int"


def _meetings(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of one fragment that hold a leader, and the members of shingles with more documents."""
    nodes, sizes, keys = _flat(table["nodes"], np.int64), _flat(table["sizes"], np.int32), _flat(table["shingles"], np.uint64)
    order = np.lexsort((nodes, -_flat(table["typical"], np.float32), keys))  # the most typical lead
    nodes, sizes, keys, remain = nodes[order], sizes[order], keys[order], _flat(table["left"], np.int32)[order]
    fresh = np.ones(len(keys), bool)  # equal sets of different batches count once
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    nodes, sizes, keys, remain = nodes[fresh], sizes[fresh], keys[fresh], remain[fresh]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(keys)))
    start, length = np.repeat(starts, lengths), np.repeat(lengths, lengths)
    rank = np.arange(len(keys)) - start
    left, right = np.zeros(0, np.int32), np.zeros(0, np.int32)
    for leader in range(LEADERS):
        members = np.flatnonzero(rank > leader).astype(np.int32)
        led = (start[members] + leader).astype(np.int32)
        near = _can_link(sizes, remain, led, members, percent)
        left, right = np.concatenate([left, led[near]]), np.concatenate([right, members[near]])
        kept = _unique_pairs(nodes[left], nodes[right])
        left, right = left[kept], right[kept]
    rest = np.flatnonzero((length > LEADERS + 1) & (rank >= LEADERS))
    return pa.table({
        "shingle": pa.concat_arrays([pa.nulls(len(left), pa.int64()), pa.array(keys[rest].view(np.int64))]),
        "shingles_left": pa.concat_arrays([pa.nulls(len(left), pa.int32()), pa.array(remain[rest])]),
        "left": np.concatenate([nodes[left], nodes[rest]]),
        "left_size": np.concatenate([sizes[left], sizes[rest]]),
        "right": pa.concat_arrays([pa.array(nodes[right]), pa.nulls(len(rest), pa.int64())]),
        "right_size": pa.concat_arrays([pa.array(sizes[right]), pa.nulls(len(rest), pa.int32())]),
    })


_PAIRS = "left long, left_size int, right long, right_size int"


def _apart(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of documents that share a shingle but no group yet."""
    keys, nodes = table["shingle"].to_numpy(), table["left"].to_numpy()
    sizes, groups, remain = (table[name].to_numpy() for name in ("left_size", "group", "shingles_left"))
    order = np.lexsort((nodes, groups, keys))
    keys, nodes, sizes, groups, remain = keys[order], nodes[order], sizes[order], groups[order], remain[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    held = 0
    for start, end in zip(starts, np.append(starts[1:], len(keys)), strict=True):
        if groups[start] == groups[end - 1]:
            continue
        # Members are in order of group: pair each with the first member of the next group and all after it.
        inner = groups[start:end]
        after = start + np.searchsorted(inner, inner, side="right")
        for i in np.flatnonzero(after < end):
            right = np.arange(after[i], end)
            right = right[_can_link(sizes, remain, start + i, right, percent)]
            lefts.append(np.full(len(right), start + i))
            rights.append(right)
            held += len(right)
        if held > HELD_PAIRS:
            left, right = np.concatenate(lefts), np.concatenate(rights)
            kept = _unique_pairs(nodes[left], nodes[right])
            lefts, rights, held = [left[kept]], [right[kept]], 0
    left, right = np.concatenate(lefts), np.concatenate(rights)
    swap = nodes[left] > nodes[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    kept = _unique_pairs(nodes[left], nodes[right])
    left, right = left[kept], right[kept]
    return pa.table({"left": nodes[left], "left_size": sizes[left], "right": nodes[right], "right_size": sizes[right]})


def _sets(batches: Iterator[pa.RecordBatch], width: int, wanted: bloom.BlockedBloom,
          fragments: range) -> Iterator[pa.RecordBatch]:
    """The shingles of possibly wanted documents, a row per fragment."""
    for batch in batches:
        batch = batch.filter(pa.array(wanted.may_contain(batch["key"].to_numpy())))
        nodes, numbers, keys, held = [], [], [], 0
        for _, shingles in shingle_sets(batch["text"], width):
            node, fragment = _node(shingles), _fragment_of(shingles, OVERLAP_FRAGMENTS)
            for number in fragments:
                nodes.append(node)
                numbers.append(number)
                keys.append(shingles[fragment == number].view(np.int64))
                held += len(keys[-1])
            if held > FRAGMENT_SHINGLES:
                yield _set_rows(nodes, numbers, keys)
                nodes, numbers, keys, held = [], [], [], 0
        yield _set_rows(nodes, numbers, keys)


def _set_rows(nodes: list[int], numbers: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.int64), *keys])
    return pa.record_batch({
        "node": pa.array(nodes, pa.int64()), "fragment": pa.array(numbers, pa.int32()),
        "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
    })


class _Join:
    """The steps of one join over ``documents(doc_id, text)``."""

    def __init__(self, documents: DataFrame, percent: int, width: int):
        self.documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        self.percent, self.width = percent, width
        width_ = width
        profiles = stored(self.documents.mapInArrow(
            lambda batches: _profiles(batches, width_), "is_document boolean, doc_id long, node long, n_shingles long"), "profiles")
        self.profiles = profiles.where("is_document").select("doc_id", "node", "n_shingles")
        self.common = (
            profiles.where("not is_document").groupBy("node").agg(F.sum("n_shingles").alias("count"))
            .orderBy(F.desc("count"), "node").limit(MAX_COMMON)
        )
        self.first_ids = self.profiles.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def overlaps(self, pairs: DataFrame, fragments: range) -> DataFrame:
        """``pairs`` with a row per fragment: shared shingles, and those of each side."""
        nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
        ids = stored(nodes.join(self.first_ids, "node").select("doc_id"), "wanted")
        wanted, width = bloom.build(ids, F.xxhash64("doc_id")), self.width
        sets = (
            self.documents.where("doc_id is not null").select("text", F.xxhash64("doc_id").alias("key"))
            .mapInArrow(lambda batches: _sets(batches, width, wanted, fragments), "node long, fragment int, shingles array<long>")
            .dropDuplicates(["node", "fragment"])
        )
        left = sets.select(F.col("node").alias("left"), "fragment", F.col("shingles").alias("left_part"))
        right = sets.select(F.col("node").alias("right"), "fragment", F.col("shingles").alias("right_part"))
        return pairs.join(left, "left").join(right, ["right", "fragment"]).select(
            *pairs.columns, F.size(F.array_intersect("left_part", "right_part")).alias("overlap"),
            F.size("left_part").alias("left_seen"), F.size("right_part").alias("right_seen"),
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """The candidate pairs that are similar enough.

        The first fragment settles most pairs: if all shingles outside it were shared and
        that still would not do, the pair goes.
        """
        enough = lambda shared: F.lit(100) * shared >= F.lit(self.percent) * (F.col("left_size") + F.col("right_size") - shared)
        most = F.col("overlap") + F.least(F.col("left_size") - F.col("left_seen"), F.col("right_size") - F.col("right_seen"))
        open_pairs = stored(
            self.overlaps(pairs, range(1)).where(enough(most))
            .select("left", "left_size", "right", "right_size", F.col("overlap").alias("before")), "pairs"
        )
        totals = self.overlaps(open_pairs, range(1, OVERLAP_FRAGMENTS)).groupBy(
            "left", "left_size", "right", "right_size", "before").agg(F.sum("overlap").alias("overlap"))
        return stored(totals.where(enough(F.col("before") + F.col("overlap"))).select("left", "right"), "similar")

    def groups(self) -> DataFrame:
        """``(node, component)`` of all nodes that link with another."""
        percent = self.percent
        order, width = _Order(self.common.toArrow()), self.width
        total = self.profiles.agg(F.sum("n_shingles")).first()[0] or 0
        fragments = 1 + total * (100 - percent) // 100 // FRAGMENT_SHINGLES
        meetings = stored(
            self.documents.select("text").mapInArrow(
                lambda batches: _prefixes(batches, width, percent, order, fragments),
                f"fragment long, {', '.join(f'{name} binary' for name in _PREFIX_COLUMNS)}")
            .groupBy("fragment").applyInArrow(lambda table: _meetings(table, percent), _MEETINGS), "meetings"
        )
        found = self.links(stored(meetings.where("shingle is null").drop("shingle", "shingles_left").distinct(), "candidates"))
        near = stored(components(found), "components")
        rest = meetings.where("shingle is not null").select("shingle", "shingles_left", "left", "left_size")
        buckets = 1 + rest.count() // FRAGMENT_SHINGLES * 2
        apart = stored(
            rest.join(near.withColumnRenamed("node", "left"), "left", "left")
            .select("shingle", "shingles_left", "left", "left_size", F.coalesce("component", "left").alias("group"),
                    F.pmod(F.xxhash64("shingle"), F.lit(buckets)).alias("bucket"))
            .groupBy("bucket").applyInArrow(lambda table: _apart(table, percent), _PAIRS).distinct(), "candidates"
        )
        if apart.isEmpty():
            return near
        return components(found.unionByName(self.links(apart)))


def similar_documents(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths; a component is all that links reach, named
    by its smallest ``doc_id``. Documents with fewer words have their whole word sequence
    as one shingle. Documents without words (null or blank text) and rows without
    ``doc_id`` link with nothing; the latter have no component. Rows that repeat a
    ``doc_id`` are returned once each. Other columns are ignored.
    """
    join = _Join(documents, percent, width)
    groups = join.groups()
    named = join.first_ids.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = stored(named.join(smallest, "component").select("node", "component_id"), "names")
    return join.profiles.join(names, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNull(), F.lit(None)).when(F.col("n_shingles") == 0, F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(read_input(spark, base_dir, "documents"))
