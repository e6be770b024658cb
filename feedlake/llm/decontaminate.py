"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words that a fixed mask keeps and ignores those between, so
it still matches when an ignored word was replaced.  The benchmark's seeds are
joined with the seeds of every document inside the tasks; around each hit the
item is laid over the document and compared word by word.  A document holds an
item when, in some stretch of ``WINDOW`` words (the whole item, if shorter), at
least ``SIMILARITY`` of the words agree.  An item of fewer than ``SHORT`` words is
cut into one piece more than it may have replaced words, so a piece stays intact
in every match; those pieces are its seeds too.

The benchmark travels to the tasks in blocks of bounded size, one pass over the
documents per block.  Words are runs of letters and digits; A-Z equal a-z.
Null and empty texts match nothing.
Repeated document rows are reported each.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import Words, mix, slabs, utf8, within_rows, words

# Word positions that each mask keeps.
MASKS = ((0, 1, 3, 4, 5), (0, 3, 7, 8, 9), (0, 1, 5, 7, 9))
# Items of fewer words are also found by their pieces.
SHORT = 12
WINDOW = 25
SIMILARITY = 0.8
# Benchmark text that one pass holds in memory.
BLOCK_BYTES = 8_000_000
_FILTER_BITS = 22
LEAKS = "doc_id long, item_id long, first_word long, n_words int, n_equal int"


def seeds(found: Words, masks: tuple):
    """(seed, position) of all texts, for one mask after the other."""
    for number, mask in enumerate(masks):
        at = within_rows(found, mask[-1] + 1)
        h = np.full(len(at), number + 1, np.uint64)
        for offset in mask:
            h = h * np.uint64(0x9FB21C651E98DF25) + found.hashes[at + offset]
        yield mix(h), at


class Index(NamedTuple):
    """A block of the benchmark: its words, and its seeds in ascending order."""

    item_ids: list
    items: Words
    seeds: np.ndarray
    positions: np.ndarray
    rows: np.ndarray  # item of each position
    masks: tuple  # those of the seeds

    def filter(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return table


def short_pieces(items: Words) -> dict[int, list[int]]:
    """Positions of the pieces of all short items, by their number of words."""
    found: dict[int, list[int]] = {}
    sizes = np.diff(items.rows)
    for row in np.flatnonzero((sizes > 0) & (sizes < SHORT)):
        n, start = int(sizes[row]), int(items.rows[row])
        replaced = n - math.ceil(SIMILARITY * n)
        cuts = [n * i // (replaced + 1) for i in range(replaced + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            found.setdefault(b - a, []).append(start + a)
    return found


def index(item_ids: list, texts: list) -> Index:
    items = words(*utf8(pa.array(texts, pa.string())))
    pieces = short_pieces(items)
    masks = (*MASKS, *(tuple(range(n)) for n in sorted(pieces)))
    listed = []
    for mask, (seed, at) in zip(masks, seeds(items, masks), strict=True):
        used = slice(None) if mask in MASKS else np.isin(at, pieces[len(mask)])
        listed.append((seed[used], at[used]))
    found, at = (np.concatenate(x) for x in zip(*listed, strict=True))
    order = np.argsort(found, kind="stable")
    return Index(item_ids, items, found[order], at[order], items.row_of(), masks)


def _candidates(found: Words, known: Index, table: np.ndarray) -> np.ndarray:
    """Distinct (text, item, word of the text on which the item's first word falls)."""
    row, parts = found.row_of(), []
    for seed, at in seeds(found, known.masks):
        hit = np.flatnonzero(table[seed >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(known.seeds, seed[hit])
        count = np.searchsorted(known.seeds, seed[hit], "right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        position = known.positions[np.repeat(low, count) + within]
        item, at = known.rows[position], np.repeat(at[hit], count)
        parts.append(np.stack([row[at], item, at - (position - known.items.rows[item])], axis=1))
    return np.unique(np.concatenate(parts), axis=0)


def _best_window(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First item word, length and equal words of the stretch that agrees best."""
    equal = np.zeros(len(item) + 1, np.int64)
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    equal[low + 1 : high + 1] = text[shift + low : shift + high] == item[low:high]
    sums, size = np.cumsum(equal), min(WINDOW, len(item))
    agree = sums[size:] - sums[:-size]
    best = int(agree.argmax())
    return best, size, int(agree[best])


def leaks_in(found: Words, known: Index, table: np.ndarray) -> list[tuple]:
    """(text, item id, first word, words, equal words) of each text and item that match."""
    best: dict[tuple, tuple] = {}
    for row, item, start in _candidates(found, known, table).tolist():
        text = found.hashes[found.rows[row] : found.rows[row + 1]]
        shift = start - int(found.rows[row])
        at, size, equal = _best_window(
            text, known.items.hashes[known.items.rows[item] : known.items.rows[item + 1]], shift
        )
        if equal >= math.ceil(SIMILARITY * size):
            now = (equal, -(shift + at), size)
            best[row, item] = max(best.get((row, item), now), now)
    return [(r, known.item_ids[i], -first, size, equal) for (r, i), (equal, first, size) in best.items()]


def benchmark_blocks(benchmark: DataFrame) -> list[Index]:
    """The benchmark's distinct items in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found.append(index([r.item_id for r in rows], [r.text for r in rows]))
    return found


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item it holds, with the best-matching stretch."""

    def search(known: Index):
        def run(batches):
            table = known.filter()
            for batch in batches:
                data, offsets = utf8(batch.column("text"))
                ids = batch.column("doc_id").to_pylist()
                for low, high in slabs(offsets):
                    found = leaks_in(words(data, offsets[low : high + 1]), known, table)
                    rows = [(ids[low + r], *rest) for r, *rest in found]
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows else []
                    if rows:
                        yield pa.RecordBatch.from_arrays(columns, _NAMES)

        return run

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    parts = [texts.mapInArrow(search(known), LEAKS) for known in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts)


_NAMES = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""

    def keep(known: Index):
        def run(batches):
            table = known.filter()
            for batch in batches:
                data, offsets = utf8(batch.column("text"))
                clean = np.ones(batch.num_rows, bool)
                for low, high in slabs(offsets):
                    for row, *_ in leaks_in(words(data, offsets[low : high + 1]), known, table):
                        clean[low + row] = False
                yield batch.filter(pa.array(clean))

        return run

    return reduce(lambda docs, known: docs.mapInArrow(keep(known), docs.schema), benchmark_blocks(benchmark), documents)
