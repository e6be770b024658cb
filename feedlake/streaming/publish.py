"""Publish-once streams: digests from the curated store, posts from the raw
post stream.

Each distinct message is published once over the stream's life.  The set of
messages already published is Spark's streaming deduplication state, kept in
the checkpoint (use the RocksDB state store provider at scale; the state holds
one key per distinct message).  A horizon can bound that state with
``dropDuplicatesWithinWatermark`` on arrival time, at the price of letting a
message older than the horizon be published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import feeds
from feedlake.operators import digest as dig
from feedlake.operators import posts as post_ops
from feedlake.sources.topics import topic_publish
from feedlake.streaming.common import start, write_batch


def _publish(batch: DataFrame, topic: str, topic_root: str, batch_id: int, kafka_options) -> None:
    """Write one micro-batch's records to a Kafka topic (at-least-once: a rerun
    batch may repeat records) or to the file-backed topic (exactly once)."""
    if kafka_options:
        topic_publish(batch.select("value"), topic, transport="kafka", kafka_options=kafka_options)
    else:
        write_batch(_records(batch, topic), f"{topic_root}/topic={topic}", batch_id)


def _records(values: DataFrame, topic: str) -> DataFrame:
    return values.select(
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        *[c for c in values.columns if c != "value"],
    )


def publish_digests(
    curated: DataFrame,
    topic_root: str,
    checkpoint: str,
    horizon: str | None = None,
    arrival_col: str = "processed_time",
    available_now: bool = True,
    kafka_options: dict[str, str] | None = None,
):
    """Publish each distinct digest message of the curated stream once, as a
    keyless record under ``<topic_root>/topic=event-digests/``."""
    events = dig.explode_envelope(curated, "body", (arrival_col,))
    rendered = dig.render_digest(dig.project_event_fields(events, (arrival_col,)), (arrival_col,))
    values = rendered.select(arrival_col, "value")
    if horizon:
        distinct = values.withWatermark(arrival_col, horizon).dropDuplicatesWithinWatermark(["value"])
    else:
        distinct = values.dropDuplicates(["value"])
    out = distinct.select("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, feeds.DIGEST_TOPIC, topic_root, batch_id, kafka_options)

    return start(out, handle, checkpoint, available_now)


def publish_posts(
    chunks: DataFrame,
    topic_root: str,
    checkpoint: str,
    horizon: str | None = None,
    available_now: bool = True,
    kafka_options: dict[str, str] | None = None,
):
    """Parse the raw post stream and publish each distinct post once (its text as
    the record value, id and author kept alongside).

    With ``horizon`` (e.g. "1 day") the published-id state keeps only posts
    received within that time of the newest chunk, so it stays bounded; a
    replay arriving later than the horizon would be published again."""
    lines = post_ops.parse_post_lines(chunks)
    if horizon:
        lines = lines.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["post_id"])
    else:
        lines = lines.dropDuplicates(["post_id"])
    distinct = lines.select("post_id", "author_id", "text", F.col("text").alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, feeds.POST_TOPIC, topic_root, batch_id, kafka_options)

    return start(distinct, handle, checkpoint, available_now)
