"""Vectors compressed to short codes, in exact integer arithmetic.

Components become the integers floor(``SCALE`` * x).  A vector is cut into equal
parts; each part position has a codebook, and a part's code is the index of its
nearest entry.  Codebooks start from the vectors with the smallest ids and are
refined in rounds: every entry becomes the floored mean of the parts nearest to it.

Distances come from matrix products in double precision that are still exact:
integers are split into limbs so small that no sum of products reaches 2^53, and
the products of the limbs are put together as 64-bit integers.  So results do not
depend on how the rows are spread over tasks, and ties go to the lower index.

Tasks return one sum and count per codebook entry, whatever the number of rows.

Vectors that are null or empty or hold null or non-finite components are left
out.  Rows without an id are encoded but start a codebook only after all others;
repeated rows count each.  With fewer vectors than entries the codebooks are
smaller.  All vectors must have one length that the number of parts divides, and
components small enough for squared distances to fit 64 bits; others are an error.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import stored

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Rows compared with a codebook at once.
SLAB_ROWS = 4096
# Totals per label that are broadcast at most; more are joined by shuffling.
BROADCAST_LABELS = 100_000


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Doubles whose sum, each shifted by ``bits`` more than the one before, is ``x``."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    count = max(1, -(-(largest.bit_length() + 1) // bits))
    low = [(x >> (bits * i)) & ((1 << bits) - 1) for i in range(count - 1)]
    return [part.astype(np.float64) for part in (*low, x >> (bits * (count - 1)))]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y.T of 64-bit integers; exact where the result fits 64 bits."""
    # The sum of ``width`` products of two limbs stays below 2^53.
    bits = (52 - math.ceil(math.log2(max(1, x.shape[1])))) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(limbs(y, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first nearest entry of each row, and the squared distance to it."""
    apart = (codebook**2).sum(axis=1) - 2 * exact_products(x, codebook)
    code = apart.argmin(axis=1)
    return code, apart[np.arange(len(x)), code] + (x**2).sum(axis=1)


def _integers(column: pa.Array, parts: int) -> np.ndarray:
    """The batch's vectors as integers: (row, part, position)."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, SLAB_ROWS):
            yield batch.slice(low, SLAB_ROWS)


def usable_vectors(embeddings: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, label, vector of the rows that take part; an error if they do not fit together."""
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector")
    ).where((F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    size = F.size("vector")
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    short, long, top = rows.agg(F.min(size), F.max(size), largest).first()
    if short is not None:
        if short != long or short % parts:
            raise ValueError(f"vectors of {short} to {long} components cannot be cut into {parts} equal parts each")
        if long * (2 * SCALE * top + 2) ** 2 >= 2**63:
            raise ValueError(f"components as large as {top} give distances over 64 bits")
    return rows


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """(part, entry, position) integers of the vectors with the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    column = first.column("vector").combine_chunks()
    return _integers(column, parts).transpose(1, 0, 2) if len(column) else np.zeros((parts, 0, 0), np.int64)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the floored mean of its parts."""
    parts, entries, width = codebooks.shape

    def sums(batches):
        total, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in _slabs(batches):
            x = _integers(batch.column("vector"), parts)
            for part in range(parts):
                code, _ = nearest_entries(x[:, part], codebooks[part])
                order = code.argsort(kind="stable")
                used, start = np.unique(code[order], return_index=True)
                total[part, used] += np.add.reduceat(x[order, part], start)
                counts[part] += np.bincount(code, minlength=entries)
        part, entry = counts.nonzero()
        columns = [part, entry, counts[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    partial = vectors.select("vector").mapInArrow(sums, ", ".join(f"{name} long" for name in names))
    moved = codebooks.copy()
    for row in partial.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:])).collect():
        moved[row.part, row.entry] = [total // row.n for total in row[3:]]
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """(part, entry, position) integers, fitted on all ``usable_vectors``."""
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refined(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (a byte per part), error (squared distance, summed over the parts)."""
    parts = len(codebooks)

    def run(batches):
        for batch in _slabs(batches):
            x = _integers(batch.column("vector"), parts)
            found = [nearest_entries(x[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, label {label}, code binary, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(encoded: DataFrame) -> DataFrame:
    """The encoded rows with the sum of the errors of all rows of their label; nulls are one label."""
    encoded = stored(encoded)
    totals = stored(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
