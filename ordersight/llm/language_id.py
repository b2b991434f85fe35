"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of a text in both directions and give every
position a probability for each language; their mean over the document decides. The network
is small and written in numpy: it is trained by backpropagation through time on a bounded
sample, and then applied to every byte of every text inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.storage import read_input
from ordersight.llm.words import text_slices

UNDETERMINED = "und"
# Documents per language that the network is trained on, and characters taken of each.
SAMPLE_DOCUMENTS = 600
SAMPLE_CHARACTERS = 240
# Tasks whose samples are merged first, so that no task receives those of the whole cluster.
TASKS_MERGED = 64
UNITS = 8
# Bytes that the layers read in one go, starting from a zero state.
TRAIN_SPAN, SPAN = 40, 128
COLUMNS = 4096
STEPS, BATCH, RATE = 260, 256, 0.02


class ByteNetwork:
    """Weights of the two layers (``in``, ``state``) and of the shared output."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        scaled = lambda *shape, by=0.3: (random.standard_normal(shape) * by).astype(np.float32)
        self.languages = languages
        self.weights = {"bias": np.zeros((len(languages), 1), np.float32)}
        for side in ("forward", "backward"):
            entry = scaled(3 * UNITS, 256)
            entry[: 2 * UNITS] += 0.5  # gates start half open
            self.weights |= {f"{side}_in": entry, f"{side}_state": scaled(3 * UNITS, UNITS), f"{side}_out": scaled(len(languages), UNITS)}

    def read(self, side: str, text: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Each position's scores from one layer. ``text`` and ``inside`` are (positions, columns)."""
        entry, state, out = (self.weights[f"{side}_{part}"] for part in ("in", "state", "out"))
        n, h = UNITS, np.zeros((UNITS, text.shape[1]), np.float32)
        scores = np.empty((len(text), len(out), text.shape[1]), np.float32)
        order = range(len(text)) if side == "forward" else range(len(text) - 1, -1, -1)
        for t in order:
            a, u = np.take(entry, text[t], axis=1), state @ h
            gates = a[: 2 * n]
            gates += u[: 2 * n]
            np.clip(gates, 0, 1, out=gates)
            new = np.tanh(a[2 * n:] + gates[n:] * u[2 * n:])
            moved = new - h
            moved *= gates[:n]
            moved += h
            moved *= inside[t]  # a column's layer starts at its first byte
            if keep is not None:
                keep.append((t, h, gates, u[2 * n:], new))
            h = moved
            np.matmul(out, h, out=scores[t])
            if keep is not None:
                keep[-1] += (h,)
        return scores

    def probabilities(self, text: np.ndarray, inside: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """(positions, languages, columns)"""
        sides = {} if keep is None else keep
        scores = self.weights["bias"]
        for side in ("forward", "backward"):
            sides[side] = None if keep is None else []
            scores = scores + self.read(side, text, inside, sides[side])
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, text: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all positions, by backpropagation through time."""
        n, steps = UNITS, {}
        error = self.probabilities(text, inside, steps)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= inside[:, None, :] / max(1, inside.sum())
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        for side in ("forward", "backward"):
            entry, state, out = (self.weights[f"{side}_{part}"] for part in ("in", "state", "out"))
            to_state, to_out = np.zeros_like(state), np.zeros_like(out)
            to_entry = np.empty((3 * n, *text.shape), np.float32)
            back = np.zeros((n, text.shape[1]), np.float32)
            for t, h, gates, inner, new, after in reversed(steps[side]):
                to_out += error[t] @ after.T
                back = (back + out.T @ error[t]) * inside[t]
                open_gates = (gates > 0) & (gates < 1)
                to_new = back * gates[:n] * (1 - new * new)
                to_entry[:n, t] = back * (new - h) * open_gates[:n]
                to_entry[n:2 * n, t] = to_new * inner * open_gates[n:]
                to_entry[2 * n:, t] = to_new
                pushed = np.concatenate([to_entry[: 2 * n, t], to_new * gates[n:]])
                to_state += pushed @ h.T
                back = back * (1 - gates[:n]) + state.T @ pushed
            flat = text.ravel()
            by_byte = [np.bincount(flat, row.ravel(), minlength=256) for row in to_entry]
            found |= {f"{side}_in": np.array(by_byte, np.float32), f"{side}_state": to_state, f"{side}_out": to_out}
        return found

    def train(self, texts: list[bytes], labels: np.ndarray, seed: int = 11) -> None:
        """Adam over random spans of ``texts``, every language drawn equally often."""
        random = np.random.default_rng(seed)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            wanted = random.integers(len(members), size=BATCH)
            chosen = [members[k][random.integers(len(members[k]))] for k in wanted]
            text, inside = np.zeros((TRAIN_SPAN, BATCH), np.int64), np.zeros((TRAIN_SPAN, BATCH), np.float32)
            for column, i in enumerate(chosen):
                start = random.integers(max(1, len(texts[i]) - TRAIN_SPAN + 1))
                part = np.frombuffer(texts[i], np.uint8)[start:start + TRAIN_SPAN]
                text[: len(part), column], inside[: len(part), column] = part, 1
            rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for name, slope in self.gradients(text, inside, wanted).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope * slope
                size = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7
                self.weights[name] -= (rate * first[name] / (1 - 0.9**step) / size).astype(np.float32)

    def documents(self, texts: pa.Array) -> np.ndarray:
        """(texts, languages): each whole text's mean probabilities; zeros for an empty text."""
        means = np.zeros((len(texts), len(self.languages)))
        for first, part in text_slices(texts):
            ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            raw = np.frombuffer(part.buffers()[2] or b"", np.uint8)
            lengths = np.diff(ends)
            spans = -(-lengths // SPAN)
            owner = np.repeat(np.arange(len(part)), spans)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
            starts = ends[:-1][owner] + number * SPAN
            sizes = np.minimum(SPAN, ends[1:][owner] - starts)
            sums = np.zeros((len(part), len(self.languages)))
            for at in range(0, len(owner), COLUMNS):
                mine = slice(at, at + COLUMNS)
                position = np.arange(int(sizes[mine].max()))[:, None]
                inside = (position < sizes[mine]).astype(np.float32)
                text = raw[np.minimum(starts[mine] + position, len(raw) - 1)].astype(np.intp)
                totals = np.einsum("tlc,tc->cl", self.probabilities(text, inside), inside)
                np.add.at(sums, owner[mine], totals)
            means[first:first + len(part)] = sums / np.maximum(lengths, 1)[:, None]
        return means


def _first_texts(table: pa.Table) -> pa.Table:
    """Of each language the ``SAMPLE_DOCUMENTS`` lowest keys, with one row each however many copies there are."""
    table = table.sort_by([("lang", "ascending"), ("key", "ascending"), ("text", "ascending")])
    languages, keys = table["lang"].to_numpy(), table["key"].to_numpy()
    begins = np.ones(len(table), bool)
    begins[1:] = languages[1:] != languages[:-1]
    fresh = begins.copy()
    fresh[1:] |= keys[1:] != keys[:-1]
    table, begins = table.filter(pa.array(fresh)), begins[fresh]
    places = np.arange(len(begins))
    return table.filter(pa.array(places - np.maximum.accumulate(np.where(begins, places, 0)) < SAMPLE_DOCUMENTS))


def _first_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held = _first_texts(pa.Table.from_batches([*held, batch])).to_batches()
    yield from held


def _sample(labelled: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_DOCUMENTS`` different texts of each language, chosen by a hash, and a part of each."""
    key = F.xxhash64("text")
    length = F.length("text")
    start = (F.pmod(key, F.greatest(length - SAMPLE_CHARACTERS, F.lit(1))) + 1).cast("int")
    part = labelled.select(
        F.col("lang").cast("string"), key.alias("key"), F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("text"),
        F.floor(F.spark_partition_id() / TASKS_MERGED).alias("tasks"))
    columns = "lang string, key long, text string, tasks long"
    chosen = part.mapInArrow(_first_of_task, columns)
    for group in (["lang", "tasks"], ["lang"]):
        chosen = chosen.groupBy(*group).applyInArrow(_first_texts, columns)
    return chosen.orderBy("lang", "key").select("lang", "text")


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network for the languages of ``labelled(text, lang)``; None if no row has both.

    It sees a sample of at most ``SAMPLE_DOCUMENTS`` documents a language, whatever the
    size of the table. Texts without letters and null or ``und`` languages teach nothing.
    """
    sample = _sample(labelled.where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))).toArrow()
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"].to_pylist()))
    network = ByteNetwork(languages)
    places = {name: i for i, name in enumerate(languages)}
    network.train([t.encode() for t in sample["text"].to_pylist()], np.array([places[x] for x in sample["lang"].to_pylist()]))
    return network


def _languages(texts: pa.Array, lettered: pa.Array, network: ByteNetwork | None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language and the mean probability of it."""
    languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    places = np.flatnonzero(lettered.to_numpy(zero_copy_only=False))
    if network is not None and len(places):
        means = network.documents(texts.take(pa.array(places)))
        languages[places] = np.array(network.languages, object)[means.argmax(axis=1)]
        scores[places] = np.minimum(means.max(axis=1), 1.0)
    return languages, scores


def _predict(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores = _languages(batch["text"], batch["lettered"], network)
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "held_out": batch["held_out"],
            "lang_pred": pa.array(languages, pa.string()), "score": scores,
        })


def identify(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``documents(doc_id, text, held_out)``.

    ``score`` is the mean probability of the predicted language over all bytes. A text that
    is null or has no letter, and any text when there is no network, is ``und`` with score 0.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "held_out", lettered.alias("lettered"), "text").mapInArrow(
        lambda batches: _predict(batches, network), "doc_id long, held_out boolean, lang_pred string, score double")


def with_held_out(documents: DataFrame) -> DataFrame:
    """The columns needed here, and whether a document is kept from training: a third by the checksum of its id."""
    third = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "lang", (third == 1).alias("held_out"))


def document_languages(documents: DataFrame) -> DataFrame:
    """Train on two thirds of ``documents(doc_id, text, lang)`` and predict the language of all."""
    marked = with_held_out(documents)
    return identify(marked, train(marked.where("not held_out")))


def _keep(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, kept = batch["row"], batch["lettered"]
        if network is not None:
            kept = pa.array(_languages(rows.field("text"), kept, network)[0] != UNDETERMINED, pa.bool_())
        yield pa.record_batch({"row": rows.filter(kept)})


def identified_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that have a language, with all their columns.

    A network is trained as for :func:`document_languages`; what it calls ``und`` goes. Since
    it finds a language for every text with a letter, only null texts and those without
    letters are rejected. Without labels to train on, the same texts stay.
    """
    network = train(with_held_out(documents).where("not held_out"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = f"row {documents.schema.simpleString()}"
    return documents.select(F.struct("*").alias("row"), lettered.alias("lettered")).mapInArrow(
        lambda batches: _keep(batches, network), schema).select("row.*")


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return document_languages(read_input(spark, base_dir, "documents"))
