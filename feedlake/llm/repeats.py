"""Passages that repeat anywhere in a corpus, found by seeds and extended to both sides.

A window is ``WINDOW`` consecutive words of one document.  A word is repeated when
some window around it also starts elsewhere, in another document or the same one.

Seeds are winnowed anchors: of every window's runs of ``ANCHOR`` words, the one with
the smallest hash (the rightmost of several).  Equal windows have equal anchors at
the same place, so only stretches around an anchor that occurs more than once can
repeat.  The stretch of an anchor is made of all windows that chose it:

* stretches that are equal as a whole repeat as a whole;
* the others meet at their anchor and are extended word by word as far as they
  agree with any other, which is decided on the hashes of their windows.  Equal
  stretches send one of them, so copies cost no more than one text.

Occurrences are counted and joined, never listed as pairs, so a passage that a third
of all documents share costs a row per occurrence.  Overlapping repeated windows
make up the maximal repeats.

Words are separated by ASCII white space and compared as they are.  Null and empty
texts have no words.  Rows that share an id but not the text are told apart by it;
equal rows repeat each other.  Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedlake.llm.components import stored
from feedlake.llm.words import mix, slabs, utf8

WINDOW = 35
ANCHOR = 8
_REPEAT = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Runs:
    """Hashes of runs of words in texts that lie one behind the other."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        new = ~_SPACE[data]
        new[1:] &= _SPACE[data[:-1]]
        firsts = offsets[:-1][offsets[:-1] < len(data)]
        new[firsts] = ~_SPACE[data[firsts]]
        starts = np.flatnonzero(new)
        self.rows = np.searchsorted(starts, offsets)  # text i has the words rows[i]:rows[i + 1]
        self.words = np.zeros(0, np.uint64)
        if len(starts):
            data, starts = data[starts[0] :], starts - starts[0]
            place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
            self.words = mix(np.add.reduceat(_BYTES[data] * _powers(_BASE, int(place.max()))[place], starts))
        n = len(self.words)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.words * _powers(_BASE, n)[:n], out=self.sums[1:])
        self.down = _powers(pow(_BASE, -1, 1 << 64), n)

    def hashed(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of every ``span`` consecutive values, the rightmost of several."""
    at, reach = np.arange(len(values)), 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = at[: len(at) - step], at[step:]
        at, reach = np.where(values[right] <= values[left], right, left), reach + step
    return at


class Stretches(NamedTuple):
    """Stretches around anchors: text, first window (as a word of the text), windows, hashes."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def stretches(runs: Runs, window: int, anchor: int) -> Stretches:
    """All stretches; every window of a text is in just one."""
    counts = np.maximum(np.diff(runs.rows) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + runs.rows[row]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = runs.hashed(np.arange(len(runs.words) - anchor + 1), anchor)
    chosen = _smallest(grams, window - anchor + 1)[start]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    windows = np.diff(np.append(first, len(start)))
    low, at = start[first], chosen[first]
    content = runs.hashed(low, windows + window - 1)
    # The same words around an anchor at another place are another stretch.
    content = mix(content + (at - low).astype(np.uint64) * np.uint64(_BASE) + windows.astype(np.uint64))
    return Stretches(row[first], low - runs.rows[row[first]], windows, grams[at], content)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """Parts of the batches that hold a bounded amount of text each, or one text."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for low, high in slabs(offsets):
            yield batch.slice(low, high - low), Runs(data, offsets[low : high + 1])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text, and a key without nulls: doc and version, which tells texts of one id apart."""
    text = F.col("text").cast("string")
    return documents.select(
        "doc_id", text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("doc"), F.hash(text).alias("version"),
    )


def _seeds(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Every stretch of every text: its text, first window, number of windows and hashes."""
    names = ["doc", "version", "first", "windows", "anchor", "content"]

    def run(batches):
        for part, runs in _read(batches):
            found = stretches(runs, window, anchor)
            of = pa.array(found.row)
            columns = [part.column("doc").take(of), part.column("version").take(of), *map(_long, found[1:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts.select("doc", "version", "text").mapInArrow(
        run, "doc long, version int, first long, windows long, anchor long, content long"
    )


def _windows(asked: DataFrame, window: int) -> DataFrame:
    """Every window of the stretches that are listed beside their text in ``asked``."""

    def run(batches):
        for part, runs in _read(batches):
            lists = part.column("asked")
            listed = lists.flatten()
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            first, windows = (listed.field(name).to_numpy(zero_copy_only=False) for name in ("first", "windows"))
            each = np.repeat(np.arange(len(first)), windows)
            start = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            of, stretch = pa.array(row[each]), pa.array(each)
            columns = [
                part.column("doc").take(of), part.column("version").take(of), _long(start),
                listed.field("single").take(stretch), listed.field("anchor").take(stretch),
                _long(runs.hashed(start + runs.rows[row[each]], window)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "version", "first", "single", "anchor", "content"])

    return asked.mapInArrow(
        run, "doc long, version int, first long, single boolean, anchor long, content long"
    )


def repeated_windows(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """doc, version, found: for each text with repeated windows, the runs of them."""
    seeds = _seeds(texts, window, anchor)
    # Counts are stored before they are joined, so that Spark can split the rows of a frequent anchor.
    shared = stored(seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    seeded = stored(seeds.join(shared, "anchor"))
    kinds = stored(seeded.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "version", "first", "windows")).alias("one")
    ))
    copied = kinds.where("n > 1").select("anchor", "content")
    whole = seeded.join(copied, ["anchor", "content"]).select("doc", "version", "first", "windows")

    # Where stretches around one anchor differ, one of each kind is extended, window by window.
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    asked = kinds.join(differing, "anchor").select("one.*", "anchor", (F.col("n") == 1).alias("single"))
    asked = asked.groupBy("doc", "version").agg(
        F.collect_list(F.struct("first", "windows", "single", "anchor")).alias("asked")
    )
    # The texts keep all their columns here, so that they are shuffled once for this join and the last.
    windows = _windows(texts.join(asked, ["doc", "version"]), window)
    again = windows.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    extended = windows.where("single").join(again, ["anchor", "content"]).select(
        "doc", "version", "first", F.lit(1).cast("long").alias("windows")
    )
    return whole.unionByName(extended).groupBy("doc", "version").agg(
        F.collect_list(F.struct("first", "windows")).alias("found")
    )


def _without(text: bytes, found: list[dict], window: int) -> tuple[bytes, int, list[dict]]:
    """The kept words, the number of all words, and the maximal repeats."""
    words, repeats, kept, end = text.split(), [], [], 0
    for run in sorted(found, key=lambda r: r["first"]):
        first, last = run["first"], run["first"] + run["windows"] + window - 1
        if first > end or not repeats:
            kept += words[end:first]
            repeats.append({"first_word": first, "n_words": 0})
        end = max(end, last)
        repeats[-1]["n_words"] = end - repeats[-1]["first_word"]
    return b" ".join(kept + words[end:]), len(words), repeats


def without_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, text, n_words, repeats of every row.

    ``text`` has the words outside all repeats, joined by spaces; ``n_words`` counts the
    words before; ``repeats`` lists the maximal repeats as (first_word, n_words).
    """
    texts = _keyed(documents)
    joined = texts.join(repeated_windows(texts, window, anchor), ["doc", "version"], "left")
    ids = documents.schema["doc_id"].dataType
    repeat = StructType([StructField("first_word", LongType()), StructField("n_words", LongType())])
    schema = StructType([
        StructField("doc_id", ids), StructField("text", StringType()), StructField("n_words", LongType()),
        StructField("repeats", ArrayType(repeat)),
    ])

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for low in range(0, batch.num_rows, 256):
                rows = zip(texts.slice(low, 256), batch.column("found").slice(low, 256), strict=True)
                kept, words, repeats = zip(*(_without(t.as_py(), f.as_py() or [], window) for t, f in rows), strict=True)
                columns = [
                    batch.column("doc_id").slice(low, 256), pa.array(kept, pa.binary()).cast(pa.string(), safe=False),
                    pa.array(words, pa.int64()), pa.array(repeats, pa.list_(_REPEAT)),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.select("doc_id", "text", "found").mapInArrow(run, schema)
