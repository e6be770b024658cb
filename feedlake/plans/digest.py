"""Digest jobs over the curated event store.

Each job takes ``(spark, tables_dir)``: the folder holding the workload's
Parquet tables.  The curated store is read with a declared schema narrowed to
the fields a job uses, which prunes the nested columns at the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import feeds, schemas
from feedlake.operators import digest as ops
from feedlake.operators import topics as topic_ops
from feedlake.plans.ingest import classified_responses, news_pages
from feedlake.session import configure, run_dir
from feedlake.sources import tables
from feedlake.sources.topics import publish_rows

# The three leaves of a listed event that a digest message reads.
DIGEST_ITEM = T.StructType(
    [
        T.StructField("coins", T.ArrayType(T.StructType([T.StructField("symbol", T.StringType())]))),
        T.StructField("date_event", T.StringType()),
        T.StructField("title", schemas.TITLE),
    ]
)
DIGEST_READ = T.StructType([T.StructField("body", T.ArrayType(DIGEST_ITEM))])


# Time at which the agenda of the coming week is made.
AGENDA_NOW = _dt.datetime(2025, 3, 15)


def read_curated_events(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The curated event store at ``path`` with a declared (possibly narrowed) schema."""
    return spark.read.schema(schema or schemas.CURATED_EVENTS).parquet(path)


def digest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct one-line digest messages of every event in the curated store."""
    configure(spark)
    curated = read_curated_events(spark, tables.table_path(tables_dir, "event_snapshots"), DIGEST_READ)
    return ops.event_digest(curated)


def event_digest(spark: SparkSession, tables_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish every distinct digest message on the digest topic, and return them.

    Without ``topic_root`` the topic lies in the run's own folder."""
    root = run_dir(spark, "event_digest")
    return publish_rows(digest_messages(spark, tables_dir), feeds.DIGEST_TOPIC, root, topic_root=topic_root)


def digest_unpublished(spark: SparkSession, tables_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish the digest messages that the digest topic lacks, and return them.

    The comparison is exact on the decoded bytes; records that are not valid
    UTF-8 match nothing.  The topic republishes the same messages many times,
    so its texts are made distinct first (combined map-side) and no single
    message can swamp a partition of the anti-join, shuffled on the text.
    """
    configure(spark)
    digests = digest_messages(spark, tables_dir)
    published = topic_ops.decoded_topic_texts(tables.topic_records(spark, tables_dir), feeds.DIGEST_TOPIC)
    missing = digests.join(published.select(F.col("text").alias("value")).distinct(), "value", "left_anti")
    return publish_rows(missing, feeds.DIGEST_TOPIC, run_dir(spark, "digest_unpublished"), topic_root=topic_root)


def news_digest(spark: SparkSession, tables_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish every distinct news message on the digest topic, and return them."""
    configure(spark)
    messages = ops.news_digest(news_pages(classified_responses(spark, tables_dir)))
    return publish_rows(messages, feeds.DIGEST_TOPIC, run_dir(spark, "news_digest"), topic_root=topic_root)


def upcoming_events(spark: SparkSession, tables_dir: str, now: _dt.datetime = AGENDA_NOW, days: int = 7) -> DataFrame:
    """Events of the ``days`` days from ``now`` on, as they were last announced."""
    configure(spark)
    return ops.upcoming_events(tables.event_snapshots(spark, tables_dir), now, days)


def event_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ops.event_items(tables.event_snapshots(spark, tables_dir))


def event_item_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ops.event_item_dedup(tables.event_snapshots(spark, tables_dir))


def event_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ops.event_field_quality(tables.event_snapshots(spark, tables_dir))


def curate_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ops.curate_amplification(tables.event_snapshots(spark, tables_dir))


def digest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per digest message both curated and published: when its first page was
    curated, when it first appeared on the digest topic, and the seconds in
    between (negative when the topic holds it from before the store's copy).

    Both sides are aggregated per message (map-side combined) before the join,
    so a message republished many times is one row on each side.
    """
    configure(spark)
    curated = ops.event_items(tables.event_snapshots(spark, tables_dir)).groupBy("value").agg(
        F.min("processed_time").alias("first_curated_at")
    )
    published = topic_ops.republish_counts(tables.topic_records(spark, tables_dir)).select(
        "value", F.col("first_timestamp").alias("first_published_at")
    )
    joined = curated.join(published, "value")
    seconds = (F.unix_micros("first_published_at") - F.unix_micros("first_curated_at")) / F.lit(1e6)
    return joined.select("value", "first_curated_at", "first_published_at", seconds.alias("latency_seconds"))
