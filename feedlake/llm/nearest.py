"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are grouped around centroids fitted on a bounded sample, so that lists hold
about equally many; a vector near a boundary joins the lists on both sides.  A query
walks a neighbour graph of the centroids in memory, and of the nearest centroids it
finds keeps those whose distance is within a ratio of the nearest one's.  It is then
compared with the members of these lists by matrix products.

The number of lists grows with the square root of the table until ``MAX_LISTS``, and
a query probes a share of them that shrinks as the table grows (``probed_lists``).
Only scores that beat the query's ``k`` + 1 best in the sample are passed on.  Lists of
more than ``PART_ROWS`` members are cut into parts; queries stream past the members
of one part, so no task holds more than those.  Scores are exact inner products in
double precision of the original vectors.

Equal vectors score alike and ties go to the smaller id, so of each distinct
vector only the ``k`` + 1 smallest ids can ever be returned; only those are
indexed, and equal queries are searched once.

Vectors that are null, zero, or hold null or non-finite components take no part.
Vectors of different lengths have no inner product; each length is searched by
itself.  Rows without an id take no part; of rows that share an id and a vector one
counts.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.components import stored

# Rows that the centroids and the first bounds are taken from at most.
SAMPLE_ROWS = 20_000
MAX_LISTS = 512
PART_ROWS = 65_536
# Lists that a vector joins at most, within a ratio of the nearest centroid's distance.
COPIES, COPY_RATIO = 2, 1.02
# Lists farther away than this ratio of the nearest one's distance are left out.
PROBE_RATIO = 1.5
_NEIGHBOURS, _SLAB_ROWS, _SLAB_SCORES = 24, 256, 8_000_000


def list_count(rows: int) -> int:
    return int(np.clip(math.isqrt(rows) // 2, 1, MAX_LISTS))


def probed_lists(rows: int) -> int:
    """Lists that a query is compared with at most: all of a small table, a third at 500,000 rows."""
    return math.ceil(list_count(rows) * min(1.0, 4.6 * rows**-0.2))


class Lists(NamedTuple):
    """Centroids and, for each, the nearest others."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    def _distances(self, x: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Distance of each vector to its own row of centroids."""
        near = self.centroids[to]
        squares = (x**2).sum(axis=1, keepdims=True) + (self.centroids**2).sum(axis=1)[to]
        return np.sqrt(np.maximum(squares - 2 * np.einsum("nd,nkd->nk", x, near), 0))

    def search(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids that a walk along the graph finds: ids and distances, nearest first.

        The walk goes on from the nearest centroids not yet visited, until none of the best is left.
        """
        total = len(self.centroids)
        count, step = min(count, total), min(total, max(4, count // 8))
        known = np.full((len(x), total), np.inf, np.float32)
        entries = np.broadcast_to(self.entries, (len(x), len(self.entries)))
        np.put_along_axis(known, entries, self._distances(x, entries), axis=1)
        left = np.ones(known.shape, bool)
        while True:
            worst = np.partition(known, count - 1, axis=1)[:, count - 1 :][:, :1]
            ahead = np.where(left, known, np.inf)
            best = np.argpartition(ahead, step - 1, axis=1)[:, :step]
            distance = np.take_along_axis(ahead, best, axis=1)
            if not ((distance <= worst) & np.isfinite(distance)).any():
                found = known.argsort(axis=1, kind="stable")[:, :count]
                return found, np.take_along_axis(known, found, axis=1)
            np.put_along_axis(left, best, False, axis=1)
            options = self.neighbours[best].reshape(len(x), -1)
            np.put_along_axis(known, options, self._distances(x, options), axis=1)


def fit_lists(sample: np.ndarray, count: int, rounds: int = 8) -> Lists:
    """Balanced k-means: a centroid's distance grows with its share of the sample."""
    rng = np.random.default_rng(17)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)].copy()
    penalty = np.zeros(len(centroids), np.float32)
    for _ in range(rounds):
        distance = (centroids**2).sum(axis=1) - 2 * sample @ centroids.T
        nearest = (distance + penalty).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        full = sizes > 0
        centroids[full] = sums[full] / sizes[full, None]
        penalty += 0.05 * distance.std() * (sizes / max(1, sizes.mean()) - 1).clip(-1, 1).astype(np.float32)
    apart = (centroids**2).sum(axis=1) - 2 * centroids @ centroids.T
    neighbours = apart.argsort(axis=1)[:, : _NEIGHBOURS + 1]
    entries = rng.choice(len(centroids), min(16, len(centroids)), replace=False)
    return Lists(centroids, neighbours, entries)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def exact_scores(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Inner products of rows in double precision, each summed in the same order."""
    slabs = [slice(low, low + 65_536) for low in range(0, len(queries), 65_536)]
    return np.concatenate([np.zeros(0), *((members[s].astype(np.float64) * queries[s]).sum(axis=1) for s in slabs)])


def _best(score: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th best score of each row; minus infinity if there are fewer."""
    if score.shape[1] < count:
        return np.full(len(score), -np.inf, np.float32)
    return np.partition(score, score.shape[1] - count, axis=1)[:, score.shape[1] - count]


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows found for each query row, itself excluded."""
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector"))
    )
    lengths = sorted(r.n for r in usable.select(F.size("vector").alias("n")).distinct().collect())
    if not lengths:
        return usable.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    return reduce(DataFrame.unionByName, (_nearest(usable.where(F.size("vector") == n), n, k) for n in lengths))


def _nearest(usable: DataFrame, size: int, k: int) -> DataFrame:
    """The search among vectors of ``size`` components."""
    alike = Window.partitionBy("key").orderBy("vec_id")
    vectors = stored(usable.withColumn("key", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    first = vectors.select("key", "vec_id", "vector").distinct().withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
    queries = vectors.where("asks").select(F.col("key")["col1"].alias("asked"), F.col("vec_id").alias("query_id")).distinct()
    asked = vectors.where("asks").groupBy(F.col("key")["col1"].alias("id")).agg(F.first("vector").alias("vector"))

    squares = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    rows, largest = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vec_id", "vector").distinct().toArrow()

    def scaled(x: np.ndarray) -> np.ndarray:
        return (x.astype(np.float64) / largest).astype(np.float32)

    def lifted(x: np.ndarray) -> np.ndarray:
        """A further component makes all vectors equally long, so the largest inner product is the nearest point."""
        x = scaled(x)
        return np.concatenate([x, np.sqrt(np.clip(1 - (x**2).sum(axis=1, keepdims=True), 0, None))], axis=1)

    sample = _matrix(sample.column("vector"), size)
    lists, sample, probes = fit_lists(lifted(sample), list_count(rows)), scaled(sample), probed_lists(rows)
    # Single-precision scores of vectors no longer than 1 are off by less than this.
    margin = (size + 8) * 2.0**-23

    def route(asks: bool):
        """Each vector once per list that it joins, or that it asks; with the score that an answer must beat."""
        count, ratio = (probes, PROBE_RATIO) if asks else (COPIES, COPY_RATIO)

        def run(batches):
            for batch in batches:
                for low in range(0, batch.num_rows, _SLAB_ROWS):
                    part = batch.slice(low, _SLAB_ROWS)
                    x = _matrix(part.column("vector"), size)
                    floor = _best(_unit(x) @ sample.T, k + 1) - margin if asks else np.zeros(len(x), np.float32)
                    found, distance = lists.search(np.pad(_unit(x), ((0, 0), (0, 1))) if asks else lifted(x), count)
                    row, place = np.nonzero(distance <= np.maximum(distance[:, :1] * ratio, 1e-6))
                    columns = [part.column(c).take(pa.array(row)) for c in ("id", "vector")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[row, place].astype(np.int32)), *columns, pa.array(floor[row])],
                        ["list", "id", "vector", "floor"],
                    )

        return run

    routed = "list int, id long, vector array<float>, floor float"
    members = stored(first.select(F.col("vec_id").alias("id"), "vector").mapInArrow(route(False), routed))
    sizes = {r.list: r["count"] for r in members.groupBy("list").count().collect()}
    parts = F.get(F.array(*(F.lit(-(-sizes.get(i, 0) // PART_ROWS)) for i in range(len(lists.centroids)))), F.col("list"))
    placed = members.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("asks", F.lit(False))
    asking = asked.mapInArrow(route(True), routed).where(parts > 0).withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts - 1))
    ).withColumn("asks", F.lit(True))

    def compare(batches):
        """Every part's members come first and are kept; its queries are compared with them as they come."""
        here, ids, kept = None, [], []
        for batch in batches:
            group = batch.column("list").to_numpy().astype(np.int64) << 32 | batch.column("part").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                run = batch.slice(a, b - a)
                if group[a] != here:
                    here, ids, kept = group[a], [], []
                vector, number = _matrix(run.column("vector"), size), run.column("id").to_numpy()
                if not asks[a]:
                    ids.append(number)
                    kept.append(vector)
                elif kept:
                    ids, kept = [np.concatenate(ids)], [np.concatenate(kept)]
                    yield from answers(number, vector, run.column("floor").to_numpy(), ids[0], kept[0])

    def answers(asked, wanted, floor, ids, vectors):
        x, unit = scaled(vectors), _unit(wanted)
        step = max(1, _SLAB_SCORES // len(x))
        for low in range(0, len(unit), step):
            score = unit[low : low + step] @ x.T
            # The floor was taken from vectors scaled alike.
            least = np.maximum(floor[low : low + step], _best(score, k + 1) - margin)
            who, near = np.nonzero(score >= least[:, None])
            exact = exact_scores(wanted[low + who], vectors[near])
            yield pa.RecordBatch.from_arrays([pa.array(asked[low + who]), pa.array(ids[near]), pa.array(exact)], ["asked", "vec_id", "score"])

    together = placed.unionByName(asking).repartition("list", "part").sortWithinPartitions("list", "part", "asks")
    near = together.mapInArrow(compare, "asked long, vec_id long, score double")
    by_score = [F.desc("score"), F.col("vec_id")]
    best = near.distinct().withColumn("n", F.row_number().over(Window.partitionBy("asked").orderBy(*by_score)))
    found = queries.join(best.where(F.col("n") <= k + 1).drop("n"), "asked").where("vec_id != query_id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
