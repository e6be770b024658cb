"""Topic record operators: decoding, display formatting, size routing, metrics.

Records carry the columns of Spark's Kafka source (topic, partition, offset,
timestamp, value).  Decoding and escaping are JVM expressions; only the JSON
re-indent of non-post records runs in an Arrow-batched pandas UDF, and it is
fed nulls for post records so they cost nothing there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import feeds
from feedlake.functions.json import json_pretty
from feedlake.functions.text import html_escape, utf8_text, utf8_valid

COORDS = ("topic", "partition", "offset")


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with ``valid`` (well-formed UTF-8) and ``text`` (null when
    not valid).  Invalid records stay as rows with their coordinates, set aside
    by ``valid`` instead of failing the job."""
    return records.select(
        *COORDS,
        utf8_valid(F.col("value")).alias("valid"),
        utf8_text(F.col("value")).alias("text"),
    )


def decoded(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records whose value is valid UTF-8, with the decoded ``text``."""
    return records.select(*COORDS, *extra, utf8_text(F.col("value")).alias("text")).where(
        F.col("text").isNotNull()
    )


def decoded_topic_texts(records: DataFrame, topic: str) -> DataFrame:
    """Decoded texts of one topic's valid records (the topic filter reaches the scan)."""
    return decoded(records.where(F.col("topic") == topic))


def route_by_topic(df: DataFrame, raw_topics=(feeds.POST_TOPIC,)) -> DataFrame:
    """Add ``display``: post texts unchanged, other texts re-indented as JSON
    when they are one JSON value and unchanged otherwise."""
    is_raw = F.col("topic").isin(*raw_topics)
    pretty = json_pretty(F.when(~is_raw, F.col("text")))
    return df.withColumn("display", F.when(is_raw, F.col("text")).otherwise(pretty))


def render_messages(records: DataFrame) -> DataFrame:
    """Display text of every decodable record."""
    return route_by_topic(decoded(records)).select(*COORDS, "display")


def route_by_size(df: DataFrame, limit: int = feeds.INLINE_LIMIT) -> DataFrame:
    """Add ``mode``, ``body`` and ``filename`` from ``display``.

    When the HTML-escaped text has at most ``limit`` code points it is sent
    inline as ``<pre>escaped</pre>`` (the tags do not count); otherwise the
    unescaped text goes as the attachment ``event.txt``.
    """
    escaped = html_escape(F.col("display"))
    inline = F.length(escaped) <= limit
    return df.select(
        "*",
        F.when(inline, F.lit("inline")).otherwise(F.lit("attachment")).alias("mode"),
        F.when(inline, F.concat(F.lit("<pre>"), escaped, F.lit("</pre>")))
        .otherwise(F.col("display"))
        .alias("body"),
        F.when(inline, F.lit(None).cast("string"))
        .otherwise(F.lit(feeds.ATTACHMENT_NAME))
        .alias("filename"),
    )


def size_routing(records: DataFrame, limit: int = feeds.INLINE_LIMIT) -> DataFrame:
    """Per decodable record: inline or attachment, with the body to send."""
    routed = route_by_size(route_by_topic(decoded(records)), limit)
    return routed.select(*COORDS, "mode", "body", "filename")


def republish_counts(records: DataFrame, topic: str = feeds.DIGEST_TOPIC) -> DataFrame:
    """How often each distinct decoded text was published on ``topic``."""
    rows = decoded(records.where(F.col("topic") == topic), ("timestamp",))
    return rows.groupBy(F.col("text").alias("value")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def approx_distinct_values_daily(
    records: DataFrame, topic: str = feeds.DIGEST_TOPIC, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct value byte strings per UTC day on ``topic`` (HyperLogLog++,
    mergeable, so no value set is ever gathered in one place)."""
    return (
        records.where(F.col("topic") == topic)
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_values"))
    )


def message_length_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic, exact count and maximum and approximate p50/p90/p99 of the
    escaped message length in code points."""
    rendered = route_by_topic(decoded(records))
    lengths = rendered.select("topic", F.length(html_escape(F.col("display"))).alias("L"))
    q = F.percentile_approx("L", [0.5, 0.9, 0.99], accuracy)
    agg = lengths.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("L").cast("long").alias("max_len")
    )
    return agg.select(
        "topic",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max_len",
    )
