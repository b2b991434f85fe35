"""Score texts with a hashed maximum-entropy language model.

The probability of a token is that of its class given the words before it, times its share
of the class. Classes come from binning the frequent tokens by frequency; all others form
the last class. The class model is a softmax over hashed features: the previous word, the
word before it (a skip feature) and both together. Its weights are trained by gradient steps
in every task, averaged over the cluster after each round.

Counts of frequent tokens travel with the model. All other tokens of a document are joined to
the stored vocabulary, so no task holds all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input, stored
from ordersight.llm.words import mix, text_slices, word_hashes

# Tokens whose counts every task holds, and classes including that of all other tokens.
FREQUENT, CLASSES = 1 << 16, 64
# Hash buckets of each of the three kinds of features.
BUCKETS, KINDS = 1 << 12, 3
ROUNDS, BATCH, RATE = 2, 8192, 0.35
# Rows of weights averaged together, and tasks whose weights meet in one group.
SLICE_ROWS, FAN_IN = 256, 256
BLOCK_TOKENS = 1 << 22
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Model:
    tokens: np.ndarray  # hashes of the frequent tokens, sorted
    counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray  # log10 of each class's summed count + 1
    bias: np.ndarray
    weights: np.ndarray  # (KINDS * BUCKETS, CLASSES)

    def lookup(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the frequent tokens, and whether each token is one."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        places = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return places, self.tokens[places] == tokens

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        places, known = self.lookup(tokens)
        return np.where(known, self.classes[places], CLASSES - 1) if len(self.tokens) else np.full(len(tokens), CLASSES - 1)

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        """Natural logarithms of the class probabilities, a row per token."""
        scores = self.weights[features[0]]
        for kind in features[1:]:
            scores += self.weights[kind]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores


def token_sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, tokens, bounds)``: word hashes with an end token after each text."""
    for first, part in text_slices(texts):
        words, bounds = word_hashes(part)
        tokens = np.insert(words, bounds[1:], END)
        yield first, tokens, bounds + np.arange(len(bounds))


def _features(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of weights, (KINDS, tokens). What stands before a text looks like an end token."""
    before = np.append(END, tokens[:-1])
    skipped = np.append(END, before[:-1])
    skipped[bounds[:-1]] = END
    both = mix(before * np.uint64(3) + skipped)
    return np.stack([(x & np.uint64(BUCKETS - 1)).astype(np.int64) + k * BUCKETS for k, x in enumerate((before, skipped, both))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held = [np.zeros(0, np.uint64)], 0

    def counted() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(block), return_counts=True)
        return pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    for batch in batches:
        for _, tokens, _ in token_sequences(batch["text"]):
            block.append(tokens)
            held += len(tokens)
            if held >= BLOCK_TOKENS:
                yield counted()
                block, held = [np.zeros(0, np.uint64)], 0
    yield counted()


def _initial(frequent: pa.Table, total: int, distinct: int) -> Model:
    """Frequency-binned classes with equal shares of the frequent tokens' total."""
    tokens, counts = frequent["token"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    before = np.cumsum(counts) - counts
    classes = (before * (CLASSES - 1) // max(1, int(counts.sum()))).astype(np.int64)
    mass = np.bincount(classes, counts + 1, minlength=CLASSES)
    mass[-1] = total - counts.sum() + distinct - len(tokens) + 1  # one for all tokens never seen
    order = np.argsort(tokens)
    return Model(
        tokens[order], counts[order], classes[order], np.log10(np.maximum(mass, 1)),
        np.where(mass > 0, np.log(np.maximum(mass, 1) / mass.sum()), -1e4).astype(np.float32),  # an empty class is impossible
        np.zeros((KINDS * BUCKETS, CLASSES), np.float32),
    )


def _train(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Gradient steps over this task's texts; returns the weights and how often each row was used."""
    model = replace(model, weights=model.weights.copy())
    slopes, used = np.full(len(model.weights), 1.0, np.float32), np.zeros(len(model.weights), np.float32)
    for batch in batches:
        for _, tokens, bounds in token_sequences(batch["text"]):
            features, classes = _features(tokens, bounds), model.classes_of(tokens)
            for at in range(0, len(tokens), BATCH):
                part, own = features[:, at:at + BATCH], classes[at:at + BATCH]
                error = np.exp(model.log_probabilities(part))
                error[np.arange(len(own)), own] -= 1
                for kind in part:
                    order = np.argsort(kind, kind="stable")
                    rows, starts = np.unique(kind[order], return_index=True)
                    slope = np.add.reduceat(error[order], starts, axis=0)
                    slopes[rows] += (slope * slope).sum(axis=1)
                    used[rows] += np.diff(np.append(starts, len(order)))
                    model.weights[rows] -= RATE * slope / np.sqrt(slopes[rows])[:, None]
    if used.any():
        starts = range(0, len(used), SLICE_ROWS)
        yield pa.record_batch({
            "slice": pa.array(range(len(starts)), pa.int32()),
            "task": pa.array([TaskContext.get().partitionId()] * len(starts), pa.int32()),
            "used": pa.array([used[s:s + SLICE_ROWS].tobytes() for s in starts], pa.binary()),
            "weights": pa.array([model.weights[s:s + SLICE_ROWS].tobytes() for s in starts], pa.binary()),
        })


_SLICES = "slice int, task int, used binary, weights binary"


def _average(table: pa.Table) -> pa.Table:
    """The mean of each row's weights over the tasks that used it."""
    total, mean = np.zeros(SLICE_ROWS), np.zeros((SLICE_ROWS, CLASSES))
    for used, weights in zip(table["used"].to_pylist(), table["weights"].to_pylist(), strict=True):
        used = np.frombuffer(used, np.float32)
        total += used
        mean += np.frombuffer(weights, np.float32).reshape(-1, CLASSES) * used[:, None]
    mean /= np.maximum(total, 1)[:, None]
    return pa.table({
        "slice": table["slice"][:1], "task": pa.array([table["task"][0].as_py() // FAN_IN], pa.int32()),
        "used": pa.array([total.astype(np.float32).tobytes()], pa.binary()),
        "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary()),
    })


def train(texts: DataFrame) -> tuple[Model, DataFrame, int, int]:
    """A model of ``texts(text)``, their vocabulary ``(token, count)``, and the number of all and of distinct tokens.

    Every text counts and is used for one round of gradient steps. The weights have a fixed
    size, so what reaches the driver does not grow with the corpus.
    """
    vocabulary = stored(
        texts.select("text").mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = _initial(vocabulary.orderBy(F.desc("count"), "token").limit(FREQUENT).toArrow(), total, distinct)
    for number in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        slices = (
            share.mapInArrow(lambda batches, model=model: _train(batches, model), _SLICES)
            .groupBy("slice", F.floor(F.col("task") / FAN_IN)).applyInArrow(_average, _SLICES)
            .groupBy("slice").applyInArrow(_average, _SLICES).toArrow()
        )
        weights = model.weights.copy()
        for number_, used, new in zip(*(slices[c].to_pylist() for c in ("slice", "used", "weights")), strict=True):
            rows = np.flatnonzero(np.frombuffer(used, np.float32) > 0)
            weights[number_ * SLICE_ROWS + rows] = np.frombuffer(new, np.float32).reshape(-1, CLASSES)[rows]
        model = replace(model, weights=weights)
    return model, vocabulary, total, distinct


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Each text's sums over its frequent tokens, and the hashes of the others."""
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        size = len(batch)
        tokens_of, frequent_of = np.zeros(size, np.int64), np.zeros(size, np.int64)
        counts_of, model_of, rare_of = np.zeros(size), np.zeros(size), []
        for first, tokens, bounds in token_sequences(batch["text"]):
            texts, starts = slice(first, first + len(bounds) - 1), bounds[:-1]
            features, classes = _features(tokens, bounds), model.classes_of(tokens)
            logs = np.empty(len(tokens))
            for at in range(0, len(tokens), BATCH):
                own = classes[at:at + BATCH]
                logs[at:at + BATCH] = model.log_probabilities(features[:, at:at + BATCH])[np.arange(len(own)), own]
            places, known = model.lookup(tokens)
            counts = np.where(known, np.log10(model.counts[places] + 1.0), 0) if known.any() else np.zeros(len(tokens))
            tokens_of[texts], frequent_of[texts] = np.diff(bounds), np.add.reduceat(known, starts, dtype=np.int64)
            counts_of[texts] = np.add.reduceat(counts, starts)
            model_of[texts] = np.add.reduceat(logs / math.log(10) - model.shares[classes], starts)
            rare_of.append(tokens[~known])
        rare = np.concatenate([np.zeros(0, np.uint64), *rare_of]).view(np.int64)
        ends = np.cumsum(np.r_[0, tokens_of - frequent_of]).astype(np.int32)
        yield pa.record_batch({
            "row": np.arange(row, row + size), "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": tokens_of,
            "frequent": frequent_of, "counts": counts_of, "model": model_of, "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)),
        })
        row += size


def score_documents(documents: DataFrame) -> DataFrame:
    """Train on ``documents(doc_id, text)`` but for a seventh, and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end token), ``n_known``
    (tokens that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability under smoothed token counts) and ``score`` (under the model). Documents are
    held out by the checksum of their id. A null or empty text is an end token alone;
    repeated rows and rows without ``doc_id`` are scored like any other. With no training
    text every token is unknown.
    """
    seventh = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    marked = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), (seventh == 2).alias("held_out"))
    model, vocabulary, total, distinct = train(marked.where("not held_out"))
    scored = stored(marked.mapInArrow(
        lambda batches: _score(batches, model),
        "row long, doc_id long, held_out boolean, n_tokens long, frequent long, counts double, model double, rare array<long>"), "scores")
    # A token outside the frequent ones makes up at most one in so many tokens, so no key is hot.
    shares = (
        scored.select("row", F.explode("rare").alias("token")).join(vocabulary, "token").groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_counts"))
    )
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(shares, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), (F.col("model") + counts).alias("score"))


def document_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_input(spark, base_dir, "documents"))
