"""Text quality scores: random-indexing word vectors and a small neural network.

Random indexing gives every hashed token a fixed sparse random vector; a
token's word vector is the sum of the random vectors of its neighbours over the
whole corpus.  Tasks add up their own sums and Spark adds those, so the result
has a fixed size whatever the corpus holds.  A document is the mean of its word
vectors; a two-layer network in numpy turns it into a probability, whose
temperature is set on training rows that the network did not see.

Tokens are runs of letters and digits and runs of punctuation.  Null texts
count as empty; an empty text is the zero vector and is scored like any other.
Repeated rows are scored each.  Without labelled rows every document scores 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.labels import in_fold, labelled_texts, training_sample
from feedlake.llm.words import Words, byte_classes, slabs, utf8, within_rows, words

BUCKET_BITS, DIMENSIONS = 14, 32
# Documents the network is fitted on at most.
TRAIN_ROWS = 20_000
TOKENS = byte_classes(punctuation=2)
_BUCKETS = 1 << BUCKET_BITS
_SUMS = [f"v{i}" for i in range(DIMENSIONS)]


def _random_indexes() -> tuple[np.ndarray, np.ndarray]:
    """Two non-zero places of each token's random vector, and their signs."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (2, _BUCKETS)), rng.choice([-1.0, 1.0], (2, _BUCKETS))


def _buckets(found: Words) -> np.ndarray:
    return (found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def context_sums(found: Words, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Per token bucket, the sum of the random vectors of adjacent tokens."""
    bucket, left = _buckets(found), within_rows(found, 2)
    total = np.zeros(_BUCKETS * DIMENSIONS)
    for at, other in ((bucket[left], bucket[left + 1]), (bucket[left + 1], bucket[left])):
        for place, sign in zip(places, signs, strict=True):
            total += np.bincount(at * DIMENSIONS + place[other], sign[other], minlength=len(total))
    return total.reshape(_BUCKETS, DIMENSIONS)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector for every token bucket, from all texts; zero for unseen ones."""

    def run(batches):
        places, signs = _random_indexes()
        total = np.zeros((_BUCKETS, DIMENSIONS))
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for low, high in slabs(offsets):
                total += context_sums(words(data, offsets[low : high + 1], TOKENS), places, signs)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *(pa.array(x) for x in total[seen].T)], ["bucket", *_SUMS]
        )

    partial = documents.select("text").mapInArrow(run, "bucket int, " + ", ".join(f"{c} double" for c in _SUMS))
    sums = partial.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in _SUMS)).toPandas()
    vectors = np.zeros((_BUCKETS, DIMENSIONS), np.float32)
    if len(sums):
        found = sums[_SUMS].to_numpy()
        found = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        vectors[sums["bucket"]] = found - found.mean(axis=0)
    return vectors


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    data, offsets = utf8(column)
    means = np.zeros((len(column), DIMENSIONS), np.float32)
    for low, high in slabs(offsets):
        found = words(data, offsets[low : high + 1], TOKENS)
        counts = np.diff(found.rows)
        full = np.flatnonzero(counts)
        if len(full):
            sums = np.add.reduceat(vectors[_buckets(found)], found.rows[:-1][full], axis=0)
            means[low + full] = sums / counts[full, None]
    return means


class Network(NamedTuple):
    """Standardised input, a tanh layer, a linear layer and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden=24, steps=3000, batch=256, rate=0.01) -> Network:
    """Train with Adam on four fifths of the rows; set the temperature on the rest."""
    rng = np.random.default_rng(5)
    if len(y) == 0:
        x, y = np.zeros((1, DIMENSIONS)), np.full(1, 0.5)
    order = rng.permutation(len(y))
    rest = order[: len(y) // 5]
    kept = order[len(rest) :]
    mean, scale = x[kept].mean(axis=0), x[kept].std(axis=0) + 1e-3
    inputs = (x - mean) / scale
    weights = [rng.normal(0, 0.2, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        at = kept[rng.integers(0, len(kept), batch)]
        w1, b1, w2, b2 = weights
        layer = np.tanh(inputs[at] @ w1 + b1)
        error = (_sigmoid(layer @ w2 + b2[0]) - y[at]) / batch
        back = np.outer(error, w2) * (1 - layer * layer)
        gradients = [inputs[at].T @ back + 1e-4 * w1, back.sum(axis=0), layer.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights, 1.0)
    if len(rest) == 0:
        return network
    logits = network.logits(x[rest])

    def loss(temperature):
        p = np.clip(_sigmoid(logits / temperature), 1e-6, 1 - 1e-6)
        return -np.mean(y[rest] * np.log(p) + (1 - y[rest]) * np.log(1 - p))

    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 61), key=loss)))


def quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1,
            rows: int = TRAIN_ROWS) -> DataFrame:
    """doc_id, held_out, score, predicted for every document, learned from ``labels.quality``.

    Word vectors come from all texts, the network from at most ``rows`` labelled
    documents outside the held-out fold.
    """
    vectors = word_vectors(documents)

    def pool(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([v.tobytes() for v in pooled(batch.column("text"), vectors)], pa.binary())],
                ["doc_id", "label", "vector"],
            )

    sample = training_sample(labels, "quality", folds, held_out_fold, rows)
    known = labelled_texts(documents, sample).mapInArrow(pool, "doc_id long, label int, vector binary").toPandas()
    known = known.sort_values(["doc_id", "vector"])
    x = np.frombuffer(b"".join(known["vector"]), np.float32).reshape(-1, DIMENSIONS)
    network = fit_network(x.astype(np.float64), known["label"].to_numpy(np.float64))

    def run(batches):
        for batch in batches:
            scores = network.score(pooled(batch.column("text"), vectors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
