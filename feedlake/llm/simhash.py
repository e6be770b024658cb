"""Near-duplicate documents by SimHash, linked by a generalised pigeonhole search.

A document's 64-bit fingerprint has a bit set when over half of its word
shingles' XXH64 values have it set.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked; linked documents form a component.

The search works on distinct fingerprints, so copies of a text cost one row.
The 64 bits are split into partitions of correlated bits, each with its own
threshold; two fingerprints within ``max_bits`` must be within the threshold in
some partition when the thresholds plus one add up to ``max_bits`` plus one.  A
dynamic programme picks the thresholds, and the number of partitions, that
cost least by the candidate counts estimated from a sample.  A partition with a
threshold is probed by listing the values one or more flips away on both sides.
Every candidate is verified on all 64 bits, and a bucket returns the links of a
spanning forest, so a large group of near copies yields a link per member.

Null and empty texts have fingerprint zero and are linked like any other.
Rows without a doc_id get the component of their fingerprint.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlake.llm.components import components, stored

SEED = 42
# Fingerprints that the candidate counts are estimated from.
SAMPLE_ROWS = 4096
# Relative cost of a shuffled row and of a comparison within a bucket.
_ROW_COST, _PAIR_COST = 100, 1
_PAIRWISE = 24
# Column that holds the fingerprint beside those of the documents.
_ADDED = "__simhash"


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words; of all words, if fewer; none without words."""
    tokens = text.lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    if len(tokens) <= shingle:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=False)]


def majority_bits(hashes: np.ndarray) -> int:
    """The value whose bits are set in over half of the hashes (none: 0)."""
    counts = np.zeros((8, 8), np.int64)
    # Eight counters of a byte each fit one 64-bit sum of up to 255 hashes.
    cuts = np.arange(0, len(hashes), 255)
    for bit in range(8 if len(hashes) else 0):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, axis=1, bitorder="little").tobytes(), "little")


def with_fingerprint(documents: DataFrame, shingle: int, name: str) -> DataFrame:
    """The documents with their fingerprint (as a signed long) in a further column."""

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            found = (
                majority_bits(np.array(shingle_hashes(t.as_py(), shingle), np.uint64)) for t in texts
            )
            values = np.fromiter(found, np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema, StructField(name, LongType())]))


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, fingerprint (as a signed long) of every row."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return with_fingerprint(texts, shingle, "fingerprint").drop("text")


class Probe(NamedTuple):
    """A partition's bits, and how many of them are flipped on both sides."""

    bits: tuple[int, ...]
    radius: int


def correlated_groups(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal groups, each grown by the bit most correlated with it."""
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    norm = np.maximum(np.linalg.norm(bits, axis=0), 1e-9)
    alike = np.abs(bits.T @ bits) / np.outer(norm, norm)
    free, groups = set(range(64)), []
    for part in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < len(range(part, 64, parts)):
            best = max(sorted(free), key=lambda b: alike[b, group].mean())
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _pair_rates(sample: np.ndarray, bits: list[int]) -> np.ndarray:
    """Share of fingerprint pairs by their distance within ``bits``; at least that of random bits."""
    part = sample & np.uint64(sum(1 << b for b in bits))
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, max(1, len(part)), (2, 1_000_000 if len(part) else 0))
    apart = np.bitwise_count(part[left] ^ part[right])[left != right]
    seen = np.bincount(apart, minlength=65)[: len(bits) + 1] / max(1, len(apart))
    return np.maximum(seen, [comb(len(bits), d) / 2 ** len(bits) for d in range(len(bits) + 1)])


def _cost(rates: np.ndarray, rows: int, radius: int) -> float:
    """Estimated cost of a partition: the rows it lists and the pairs that meet."""
    width = len(rates) - 1
    listed = sum(comb(width, r) for r in range(radius + 1))
    # Values within the radius of both sides of a pair, by the pair's distance.
    common = {0: [1], 1: [1 + width, 2, 2]}.get(radius, [listed] * (2 * radius + 1))
    return _ROW_COST * rows * listed + _PAIR_COST * rows * rows / 2 * sum(
        c * r for c, r in zip(common, rates, strict=False)
    )


def plan_probes(sample: np.ndarray, rows: int, max_bits: int) -> list[Probe]:
    """The cheapest partitions and thresholds that find every pair within ``max_bits``."""
    plans = []
    for parts in range(1, max_bits + 2):
        groups = correlated_groups(sample, parts)
        rates = [_pair_rates(sample, g) for g in groups]

        @cache
        def best(part: int, left: int, groups=groups, rates=rates) -> tuple[float, tuple[Probe, ...]]:
            """Cheapest thresholds of the partitions from ``part`` on that use up ``left``."""
            if part == len(groups):
                return (0.0, ()) if left == 0 else (float("inf"), ())
            options = [best(part + 1, left)]  # this partition is not probed
            for used in range(1, left + 1):
                radius = used // 2  # threshold used - 1, half of it on each side
                cost, rest = best(part + 1, left - used)
                options.append((cost + _cost(rates[part], rows, radius), (Probe(tuple(groups[part]), radius), *rest)))
            return min(options, key=lambda o: o[0])

        plans.append(best(0, max_bits + 1))
    return list(min(plans, key=lambda p: p[0])[1])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys(fingerprint, number: int, probe: Probe):
    """A bucket key for each value up to ``radius`` flips away within the probe's bits."""
    mask = sum(1 << b for b in probe.bits)
    flips = [sum(1 << b for b in c) for r in range(probe.radius + 1) for c in combinations(probe.bits, r)]
    value = fingerprint.bitwiseAND(F.lit(_signed(mask)))
    return F.transform(
        F.array(*(F.lit(_signed(f)) for f in flips)),
        lambda flip: F.xxhash64(F.lit(number), value.bitwiseXOR(flip)),
    )


def bucket_keys(fingerprint, probes: list[Probe]):
    """Array of the bucket keys of a fingerprint column under all probes."""
    return F.concat(*(_keys(fingerprint, number, probe) for number, probe in enumerate(probes)))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one bucket, at most one per value."""
    found, left = [], values
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            value = frontier.pop()
            near = np.bitwise_count(left ^ value) <= max_bits
            if near.any():
                new = left[near]
                found.append((np.full(len(new), value), new))
                frontier.extend(new)
                left = left[~near]
    return found


def bucket_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    # Small buckets: compare each row with those 1, 2, ... places further on.
    end = np.repeat(np.where(sizes <= _PAIRWISE, starts + sizes, 0), sizes)
    at = np.arange(len(keys))
    for step in range(1, _PAIRWISE):
        at = at[at + step < end[at]]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_bits]
        found.append((values[near], values[near + step]))
    for start, size in zip(starts[sizes > _PAIRWISE], sizes[sizes > _PAIRWISE], strict=True):
        found += spanning_links(values[start : start + size], max_bits)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """a, b: links that connect all fingerprints within ``max_bits`` of each other."""
    rows = distinct.count()
    known = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()["fingerprint"]
    probes = plan_probes(known.to_numpy(np.int64).view(np.uint64), rows, max_bits)

    def run(batches):
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def record(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last bucket may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield record(*bucket_links(keys[:done], values[:done], max_bits))
                keys, values = keys[done:], values[done:]
        if len(keys):
            yield record(*bucket_links(keys, values, max_bits))

    listed = distinct.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), probes)).alias("key"))
    return listed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def linked_fingerprints(found: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, first_id (its smallest doc_id), root (the same throughout a component)."""
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id (smallest linked doc_id) per row."""
    found = stored(fingerprints(documents, shingle))
    linked = linked_fingerprints(found, max_bits)
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = linked.join(first, "root").select("fingerprint", "component_id")
    return found.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without their near duplicates, with all their columns.

    Of each component the document with the smallest doc_id stays, and of its
    texts under that id the one with the smallest fingerprint.  Rows that share an
    id but are not linked are judged apart.  Rows without an id cannot be told
    apart by it and stay.
    """
    found = stored(fingerprints(documents, shingle))
    linked = linked_fingerprints(found, max_bits).where("first_id is not null")
    first = linked.groupBy("root").agg(F.min(F.struct(F.col("first_id").alias("doc_id"), "fingerprint")).alias("first"))
    chosen = stored(first.select("first.doc_id", F.col("first.fingerprint").alias(_ADDED)))
    ids = found.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    ids = stored(ids.join(chosen.select("doc_id", F.lit(True).alias("stays")).distinct(), "doc_id", "left"))
    kept = documents.join(ids.where("stays is null").select("doc_id"), "doc_id", "left_anti")
    repeated = ids.where("n > 1 and stays").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    several = with_fingerprint(kept.join(repeated, "doc_id", "left_semi"), shingle, _ADDED)
    several = several.join(chosen, ["doc_id", _ADDED], "left_semi").dropDuplicates(["doc_id", _ADDED])
    return once.select(documents.columns).unionByName(several.select(documents.columns))
