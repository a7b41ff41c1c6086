"""Quality classifier: logistic regression over hashed word n-grams.

A text's features are the n-grams (one and two words) of its words and of their shapes.
A shape keeps a word's case, digits and punctuation and drops which letters it has
(``Hello!!`` and ``Stop!!`` are both ``Aa!``), so the model also judges words that it never
met.  A word equal to the one before it gets a shape of its own.  Each n-gram hashes to a
slot; its value is the square root of its share of the text's n-grams, so long and short
texts have features of one size.  Training follows the regularised leader (FTRL-proximal),
which keeps most weights at exactly zero.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts, schema_of
from tillroll.llm.words import mix, ngram_hashes, word_hashes

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("9")
_REPEATED = np.uint64(0x5EED)


@dataclass(frozen=True)
class Training:
    """Settings of the model and of its training."""

    slots: int = 1 << 20
    #: Labelled texts to learn from at most: those whose ids hash lowest.
    max_texts: int = 10_000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.01


def features(text: str, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's n-grams and their values; the last slot is the intercept."""
    data = text.encode()
    words = word_hashes(data)
    if not len(words):
        return np.array([slots]), np.ones(1)
    shapes = _SHAPES[np.frombuffer(data, np.uint8)]
    shapes = shapes[np.concatenate(([True], shapes[1:] != shapes[:-1]))]
    shapes = word_hashes(shapes.tobytes())
    if len(shapes) == len(words):
        shapes[1:][words[1:] == words[:-1]] ^= _REPEATED
    found = [words, ngram_hashes(words, 2), mix(shapes), mix(ngram_hashes(shapes, 2))]
    at, value = [np.array([slots])], [np.ones(1)]
    for grams in found:
        if len(grams):
            slot, n = np.unique(grams % np.uint64(slots), return_counts=True)
            at.append(slot.astype(np.int64))
            value.append(np.sqrt(n / len(grams)))
    return np.concatenate(at), np.concatenate(value)


class Ftrl:
    """Logistic regression trained one text at a time."""

    def __init__(self, settings: Training):
        self.settings = settings
        self.z = np.zeros(settings.slots + 1)
        self.n = np.zeros(settings.slots + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        s, z, n = self.settings, self.z[at], self.n[at]
        return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))

    def learn(self, at: np.ndarray, value: np.ndarray, label: int, importance: float = 1.0) -> None:
        weights = self.weights(at)
        gradient = importance * (sigmoid(weights @ value) - label) * value
        grown = self.n[at] + gradient**2
        np.add.at(self.z, at, gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.settings.alpha * weights)
        np.add.at(self.n, at, gradient**2)


def sigmoid(x: float) -> float:
    """Probability for log-odds."""
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -60, 60))))


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> np.ndarray:
    """Weights learned from the texts that ``labels`` (an id and a label of 0 or 1) marks.

    At most ``settings.max_texts`` texts are read, so one task can train on them and the ids
    can be broadcast.  Labels that are NULL are left out; without any label all weights
    are zero.
    """
    marked = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    marked = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_texts)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "doc_id", "text", "label")
    schema = schema_of("slot int, weight double")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Ftrl(settings), []
        for batch in batches:
            for text, label in zip(batch.column(2), batch.column(3)):
                at, value = features(text.as_py(), settings.slots)
                seen.append((at.astype(np.int32), value.astype(np.float32), label.as_py()))
        order = np.random.default_rng(0)
        for _ in range(settings.epochs):
            for k in order.permutation(len(seen)):
                model.learn(*seen[k])
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(weights[at])], names=schema.names)

    found = examples.repartition(1).sortWithinPartitions("at", "doc_id", "text").mapInArrow(fit, schema).toPandas()
    weights = np.zeros(settings.slots + 1)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) for every row.

    NULL and empty texts get the score of a text without words.  Repeated rows each get a
    row, a NULL id stays NULL, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return map_texts(docs, lambda: _scorer(shared.value), "score double", id_col, text_col)


def _scorer(weights: np.ndarray):
    def row(text: str) -> tuple:
        at, value = features(text, len(weights) - 1)
        return (sigmoid(weights[at] @ value),)

    return row


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more.

    NULL and empty texts score as ones without words, and repeated rows share one fate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = _scorer(shared.value)
        for batch in batches:
            good = [row(text.as_py() or "")[0] >= least for text in batch.column(text_col)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
