"""Social post stream: raw chunks to post lines to distinct posts.

A chunk holds zero or more lines ending in ``\\n`` or ``\\r\\n``; a line is
``{"data": {"id": ..., "text": ..., "author_id": ...}}``.  Splitting, line
numbering and JSON checks are JVM expressions over the chunk; no per-line
Python runs and no window is needed to number lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import is_json_object

_BLANK = r"(?U)^\s*$"


def chunk_lines(chunk) -> "F.Column":
    """The non-blank lines of a chunk in order, each without a trailing ``\\r``."""
    lines = F.transform(F.split(chunk, "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    return F.filter(lines, lambda x: ~x.rlike(_BLANK))


def _checked_lines(chunks: DataFrame) -> DataFrame:
    """Every non-blank line with what it holds, and whether it is a post (``valid``)."""
    lines = chunks.select(
        "chunk_id",
        "connection_id",
        "received_at",
        F.posexplode(chunk_lines(F.col("chunk"))).alias("pos", "line"),
    )
    v = F.when(is_json_object(F.col("line")), F.try_parse_json(F.col("line")))
    data = F.try_variant_get(v, "$.data", "variant")
    id_v = F.try_variant_get(v, "$.data.id", "variant")
    is_post = F.schema_of_variant(data).startswith("OBJECT") & (F.schema_of_variant(id_v) == "STRING")
    return lines.select(
        "chunk_id",
        "connection_id",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.try_variant_get(v, "$.data.id", "string").alias("post_id"),
        F.try_variant_get(v, "$.data.author_id", "string").alias("author_id"),
        F.try_variant_get(v, "$.data.text", "string").alias("text"),
        "line",
        F.coalesce(is_post, F.lit(False)).alias("valid"),
    )


def parse_post_lines(chunks: DataFrame) -> DataFrame:
    """One row per valid post line: chunk coordinates, 1-based ``line_no`` among
    the chunk's non-blank lines, and the post's id, author and text.

    Truncated lines, error lines and lines whose ``data.id`` is not a string
    give nothing.
    """
    return _checked_lines(chunks).where("valid").drop("line", "valid")


def rejected_lines(chunks: DataFrame) -> DataFrame:
    """The non-blank lines that are not valid posts, as they came."""
    return _checked_lines(chunks).where("not valid").select(
        "chunk_id", "connection_id", "received_at", "line_no", "line"
    )


def distinct_posts(lines: DataFrame) -> DataFrame:
    """One row per post id: author and text of its earliest line (least
    received_at, then chunk_id, then line_no) and how many lines carried it.

    ``min`` over a struct is an ordinary partial aggregate, so replays of a
    popular post are combined map-side."""
    first = F.min(F.struct("received_at", "chunk_id", "line_no", "author_id", "text"))
    agg = lines.groupBy("post_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "post_id",
        F.col("f.author_id").alias("author_id"),
        F.col("f.text").alias("text"),
        F.col("f.received_at").alias("first_received_at"),
        "copies",
    )
