"""Labelled rows for training: folds by document id, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text modulo ``folds`` is ``fold`` (null id: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(labels: DataFrame, label: str, folds: int, held_out_fold: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out fold: doc_id, label (0 or 1).

    Ids are taken in the order of a hash, so the sample is random but the same
    in every run.  Null ids and labels take no part; of an id labelled several
    times the larger label counts.
    """
    known = labels.where(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~in_fold(F.col("doc_id"), folds, held_out_fold)
    )
    return (
        known.groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )


def labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id, text, label of the sampled documents.

    The sample is broadcast: its size is bounded by the ``rows`` it was taken with.
    """
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(sample), "doc_id")
