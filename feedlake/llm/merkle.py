"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree per branch (say, per language), in a given
order; the branches' top digests are the leaves of a last tree, whose top is the
manifest's root.  In a tree every two neighbours are hashed to one node, and a
last node without a neighbour is hashed alone, until one node is left.

The trees are stored as records that lead from a digest to what lies below it,
``SEGMENT_LEVELS`` levels at a time.  Proofs come from walking down from the root:
every record is looked up by its digest, the digits of a leaf's rank choose the
way, the children that are not chosen are collected, and the segments of the way
are put in order from the leaf up.  Leaves under one record share the way to it,
so each record is looked up once for all of them.

Digests are lowercase hex SHA-256; inputs are concatenated as text.  Null
branches come first and null order values before others; equal rows get a leaf
each.  A null field and an empty one give different leaves.  A text of any length
is hashed where it lies; only digests move.  An empty table has an empty manifest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.components import stored

SEGMENT_LEVELS = 8
SEGMENT = 1 << SEGMENT_LEVELS
_NO_STEPS = "array<struct<left:string,right:string>>"


def hashed(*values: Column) -> Column:
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its UTF-8 size, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return hashed(
        *(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda digest, step: hashed(step["left"], digest, step["right"]))


def siblings_text(proof: Column) -> Column:
    """All digests of a proof, from the leaf up, as one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _levels(nodes: Column, total: Column) -> Column:
    """``nodes`` and the levels above them within a segment of a tree with ``total`` nodes."""

    def join_pairs(level: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)),
            lambda i: hashed(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))),
        )

    # A level is needed for every power of two below the number of nodes.
    powers = F.array(*(F.lit(1 << level) for level in range(SEGMENT_LEVELS)))
    return F.aggregate(
        F.filter(powers, lambda power: power < total),
        F.array(nodes),
        lambda levels, _: F.concat(levels, F.array(join_pairs(F.element_at(levels, -1)))),
    )


def _steps(levels: Column, at: Column) -> Column:
    """For the node at place ``at`` of a segment, what lies beside it on each level."""

    def step(level: Column, height: Column) -> Column:
        place = F.call_function("shiftright", at, height)
        beside = F.coalesce(F.get(level, place.bitwiseXOR(F.lit(1))), F.lit(""))
        is_right = place % 2 == 1
        return F.struct(
            F.when(is_right, beside).otherwise("").alias("left"), F.when(is_right, "").otherwise(beside).alias("right")
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their rank within the branch (from 0) and the branch's number of rows.

    Rows are sorted across tasks; only the number of rows per task and branch is
    summed up in order.
    """
    keys = ["branch", *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())
    )
    parts = placed.groupBy("branch", "part").agg(F.count("*").alias("n"))
    along = Window.partitionBy("branch").orderBy("part")
    offsets = parts.select(
        "branch", "part",
        (F.sum("n").over(along) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("branch")).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("branch", "part").orderBy(*order))
    return placed.withColumn("within", within).join(offsets, ["branch", "part"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1
    ).drop("part", "within", "before")


class Trees(NamedTuple):
    """One tree per branch: its leaves by segment, and the records of each height, lowest first."""

    leaves: DataFrame
    records: list[DataFrame]

    def tops(self) -> DataFrame:
        return self.records[-1].select("branch", "digest")


def _segment(rank: str) -> Column:
    return F.shiftright(rank, SEGMENT_LEVELS).alias("segment")


def plant(nodes: DataFrame) -> Trees:
    """The trees over ``nodes``: branch, rank, total, digest and payload."""
    members = F.array_sort(F.collect_list(F.struct("rank", "digest", "payload"))).alias("members")
    leaves = stored(nodes.groupBy("branch", "total", _segment("rank")).agg(members))
    below, records = leaves.withColumn("nodes", F.col("members.digest")), []
    while True:
        records.append(stored(
            below.select("branch", "total", "segment", _levels(F.col("nodes"), F.col("total")).alias("levels"))
            .withColumn("digest", F.element_at(F.element_at("levels", -1), 1))
        ))
        if (records[-1].agg(F.max("total")).first()[0] or 0) <= SEGMENT:
            return Trees(leaves, records)
        up = records[-1].select(
            "branch", F.ceil(F.col("total") / SEGMENT).alias("total"), F.col("segment").alias("rank"), "digest"
        )
        in_order = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("nodes")
        below = up.groupBy("branch", "total", _segment("rank")).agg(in_order)


def descend(trees: Trees, tops: DataFrame) -> DataFrame:
    """payload, digest, top, proof of every leaf.

    ``tops`` has each branch's top digest and the steps above it.
    """
    way = tops.select("branch", "digest", F.col("digest").alias("top"), F.lit(0).cast("long").alias("segment"), "above")

    def looked_up(records: DataFrame) -> DataFrame:
        by_digest = records.select("branch", "digest", "levels").dropDuplicates(["branch", "digest"])
        return way.join(by_digest, ["branch", "digest"])

    children = F.transform(F.element_at("levels", 1), lambda digest, at: F.struct(
        digest.alias("digest"), (F.col("segment") * SEGMENT + at).alias("segment"),
        F.concat(_steps(F.col("levels"), at), "above").alias("above"),
    ))
    for records in reversed(trees.records[1:]):
        way = looked_up(records).select("branch", "top", F.inline(children))
    asked = looked_up(trees.records[0]).join(trees.leaves.select("branch", "segment", "members"), ["branch", "segment"])
    found = F.transform("members", lambda leaf, at: F.struct(
        leaf["payload"].alias("payload"), leaf["digest"].alias("digest"),
        F.concat(_steps(F.col("levels"), at), "above").alias("proof"),
    ))
    return asked.select("top", F.inline(found))


def manifest(rows: DataFrame, leaf: Column, branch: Column, order: Column, **kept: Column) -> DataFrame:
    """Per row: the ``kept`` columns, leaf, subroot, root and proof.

    A proof lists, from the leaf up, the digests to the left and right of the way.
    """
    # Null sorts before every text, and an empty text before others.
    in_branch = F.coalesce(F.concat(F.lit("="), branch.cast("string")), F.lit(""))
    nodes = rows.select(
        in_branch.alias("branch"), order.alias("place"), leaf.alias("digest"),
        F.struct(*(column.alias(name) for name, column in kept.items())).alias("payload"),
    )
    trees = plant(ranked(nodes, ["place", "digest"]))
    branches = trees.tops().select(
        F.lit("").alias("branch"), F.col("branch").alias("place"), "digest", F.struct("branch").alias("payload")
    )
    last = plant(ranked(branches, ["place"]))
    none_above = F.array().cast(_NO_STEPS).alias("above")
    tops = stored(descend(last, last.tops().select("branch", "digest", none_above)))
    root = last.tops().first()
    return descend(trees, tops.select("payload.branch", "digest", F.col("proof").alias("above"))).select(
        "payload.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root.digest if root else None).cast("string").alias("root"), "proof",
    )
