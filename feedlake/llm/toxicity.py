"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A document's features are the distinct hashed words, word pairs and pairs with
one word between them.  FTRL-proximal keeps a learning rate per feature, and
its L1 term leaves most weights at exactly zero, so the model that travels to
the tasks is a short sorted list.  A feature counts once per document however
often it occurs, so long and repetitive texts are scored like short ones.

Null texts count as empty; an empty text scores the base rate.  Repeated rows
are scored each.  Without labelled rows every document scores 0.25.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.labels import in_fold, labelled_texts, training_sample
from feedlake.llm.words import Words, mix, slabs, utf8, within_rows, words

FEATURE_BITS = 22
# Documents the model is fitted on at most.
TRAIN_ROWS = 10_000
_GRAMS = ((0, 0xFF51AFD7ED558CCD), (1, 0xC4CEB9FE1A85EC53), (2, 0x2545F4914F6CDD1D))


class Model(NamedTuple):
    """Non-zero weights by ascending feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(found: Words):
    """(feature, text) pairs of all words, adjacent pairs and pairs around one word."""
    row = found.row_of()
    for gap, factor in _GRAMS:
        at = within_rows(found, gap + 1)
        h = found.hashes[at] * np.uint64(factor)
        if gap:
            h = h + found.hashes[at + gap]
        yield mix(h) >> np.uint64(64 - FEATURE_BITS), row[at]


def ftrl(examples, labels, epochs=3, alpha=3.0, beta=1.0, l1=10.0) -> Model:
    """Fit the weights on arrays of distinct features, one example at a time."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size, np.float32), np.zeros(size, np.float32)
    positive, total = sum(labels), len(labels)
    intercept = math.log((positive + 0.5) / (total - positive + 1.5))
    for _ in range(epochs):
        for at, y in zip(examples, labels, strict=True):
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            w = _weights(zi, root, alpha, beta, l1)
            gradient = _sigmoid(intercept + float(w.sum())) - y
            square = gradient * gradient
            z[at] = zi + gradient - (np.sqrt(ni + square) - root) / alpha * w
            n[at] = ni + square
    kept = np.flatnonzero(np.abs(z) > l1)
    return Model(kept, _weights(z[kept], np.sqrt(n[kept]), alpha, beta, l1), intercept)


def _weights(z, root, alpha, beta, l1):
    return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / (beta + root) * alpha)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out_fold: int,
          rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""
    sample = training_sample(labels, label, folds, held_out_fold, rows)

    def distinct_features(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            lists = []
            for low, high in slabs(offsets):
                found = words(data, offsets[low : high + 1])
                keys = [(row.astype(np.int64) << FEATURE_BITS) | f.astype(np.int64) for f, row in features(found)]
                keys = np.unique(np.concatenate(keys))
                cuts = np.searchsorted(keys, np.arange(1, high - low) << FEATURE_BITS)
                lists += [(x & ((1 << FEATURE_BITS) - 1)).astype(np.int32).tobytes() for x in np.split(keys, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(lists, pa.binary())],
                ["doc_id", "label", "features"],
            )

    def fit(batches):
        examples, ys = [], []
        for batch in batches:
            examples += [np.frombuffer(x, np.int32) for x in batch.column("features").to_pylist()]
            ys += batch.column("label").to_pylist()
        model = ftrl(examples, ys)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features.astype(np.int32).tobytes()]),
             pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.intercept])],
            ["features", "weights", "intercept"],
        )

    examples = labelled_texts(documents, sample).mapInArrow(
        distinct_features, "doc_id long, label int, features binary"
    )
    # The sample is bounded, so one task can hold and fit it.
    one = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", "features"), "doc_id")
    found = one.mapInArrow(fit, "features binary, weights binary, intercept double").collect()
    if not found:
        return ftrl([], [])
    row = found[0]
    return Model(np.frombuffer(row.features, np.int32), np.frombuffer(row.weights, np.float32), row.intercept)


def score_batch(model: Model, column: pa.Array) -> np.ndarray:
    """Probability of the label for each text."""
    data, offsets = utf8(column)
    table = np.zeros(1 << FEATURE_BITS, bool)
    table[model.features] = True
    scores = []
    for low, high in slabs(offsets):
        found = words(data, offsets[low : high + 1])
        keys = []
        for f, row in features(found):
            hit = np.flatnonzero(table[f])
            keys.append((row[hit].astype(np.int64) << FEATURE_BITS) | f[hit].astype(np.int64))
        keys = np.unique(np.concatenate(keys))
        weight = model.weights[np.searchsorted(model.features, keys & ((1 << FEATURE_BITS) - 1))]
        total = np.bincount(keys >> FEATURE_BITS, weight, minlength=high - low)
        scores.append(_sigmoid(model.intercept + total))
    return np.concatenate(scores) if scores else np.zeros(0)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, score: the model's probability for every whole text."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_batch(model, batch.column("text")))], ["doc_id", "score"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """doc_id, held_out, score, predicted for every document, learned from ``labels.toxic``."""
    model = train(documents, labels, "toxic", folds, held_out_fold)
    return score(documents, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, with all their columns.

    Scores are computed on the rows themselves, so no join on the id is needed
    and rows that share an id are judged by their own text.
    """
    model = train(documents, labels, "toxic", folds=5, held_out_fold=0)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(score_batch(model, batch.column("text")) < 0.5))

    return documents.mapInArrow(keep, documents.schema)
