"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A batch's UTF-8 bytes are classified by a 256-entry table; a word is a maximal
run of bytes of one non-zero class.  A word's hash is a polynomial over its
bytes, read off prefix sums, so no Python object is made per word.  A-Z hash
as a-z.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.worker_state import kept_in_process

# Bytes hashed at once; bounds the temporary arrays whatever the batch holds.
SLAB_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def byte_classes(*, digits: int = 1, punctuation: int = 0) -> np.ndarray:
    """Class of each byte: letters and non-ASCII 1, white space and controls 0."""
    table = np.zeros(256, np.uint8)
    table[33:127] = punctuation
    table[48:58] = digits
    table[65:91] = table[97:123] = table[128:] = 1
    return table


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


WORDS = byte_classes()
_VALUES = _byte_values()


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for at least ``n`` bytes."""
    tables = kept_in_process("hash_powers", dict)
    if not tables or len(tables["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLAB_BYTES), base, np.uint64)
            steps[0] = 1
            tables[name] = np.multiply.accumulate(steps)
    return tables["up"], tables["down"]


class Words(NamedTuple):
    """Words of a batch: hash and byte range of each, and each text's range of words."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray  # text i has the words rows[i]:rows[i + 1]

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slabs(offsets: np.ndarray, size: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes together (a longer text alone)."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> Words:
    """All words of the texts that ``utf8`` returned."""
    parts = [_slab_words(data, offsets[low : high + 1], classes) for low, high in slabs(offsets)]
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, start, end, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, start, end, np.concatenate([[0], np.cumsum(counts)]))


def _slab_words(data, offsets, classes):
    base, n = int(offsets[0]), int(offsets[-1] - offsets[0])
    data, offsets = data[base : base + n], offsets - base
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets) - 1, np.int64)
    kind = classes[data]
    new = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[offsets[:-1][offsets[:-1] < n]] = True
    edges = np.flatnonzero(new)
    ends = np.append(edges[1:], n)
    kept = kind[edges] != 0
    start, end = edges[kept], ends[kept]
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    counts = np.diff(np.searchsorted(start, offsets))
    return hashes, start + base, end + base, counts


def within_rows(found: Words, span: int) -> np.ndarray:
    """Positions at which ``span`` consecutive words lie in one text."""
    last = np.repeat(found.rows[1:], np.diff(found.rows)) - span
    return np.flatnonzero(np.arange(len(found.hashes)) <= last)
