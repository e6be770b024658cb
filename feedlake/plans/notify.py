"""Topic, post and notification jobs.

Topic records are read as Spark's Kafka source returns them.  Each job takes
``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import feeds
from feedlake.operators import delivery, posts
from feedlake.operators import subscribers as subs
from feedlake.operators import timeline
from feedlake.operators import topics as tops
from feedlake.plans import bot
from feedlake.plans import subscribers as subscriber_jobs
from feedlake.session import configure, run_dir
from feedlake.sources import lake, members, snapshots, tables
from feedlake.sources.topics import publish_rows
from feedlake.streaming import waves


def topic_records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.decode_records(tables.topic_records(spark, tables_dir))


def render_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.render_messages(tables.topic_records(spark, tables_dir))


def size_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.size_routing(tables.topic_records(spark, tables_dir))


def message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.message_length_quantiles(tables.topic_records(spark, tables_dir))


def digest_republish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.republish_counts(tables.topic_records(spark, tables_dir))


def approx_distinct_digests_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tops.approx_distinct_values_daily(tables.topic_records(spark, tables_dir))


def outbox(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Formatted deliveries: each decodable record routed by size, then fanned
    out to every subscriber (formatting runs once per record)."""
    routed = tops.size_routing(records)
    return delivery.fanout(routed, subscribers).select(
        "topic", "partition", "offset", "subscriber_id", "mode", "body", "filename"
    )


def notify_subscribers(
    spark: SparkSession,
    tables_dir: str,
    sender: delivery.Sender | None = None,
    content_cols: tuple[str, ...] = delivery.CONTENT,
    state: str | None = None,
) -> DataFrame:
    """Every topic message to every stored subscriber, as an outbox.

    With a ``sender``, which gets ``content_cols`` of each message, the messages are
    delivered in waves (``streaming.waves``).  ``state`` is a folder to keep between
    runs: a run sends only what came after the topic positions saved there, and to
    the subscribers that are left.  Without it every run starts anew.  The surviving
    set is saved as a snapshot.
    """
    configure(spark)
    records = tables.topic_records(spark, tables_dir)
    stored = subs.load_subscribers(tables.subscriber_files(spark, tables_dir))
    if sender is not None:
        root = state or run_dir(spark, "notify_subscribers")
        if not lake.exists(spark, f"{root}/members"):
            members.change(stored, True, f"{root}/members")
        waves.deliver_in_waves(records, sender, root, content_cols=content_cols)
        snapshots.write_snapshot(members.current(spark, f"{root}/members"), f"{root}/subscribers")
    return outbox(records, stored)


def notify_with_eviction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the bot: each record goes to all current subscribers, and those lost
    for good get no later one.

    The recorded chat states answer for the chat service.  The run's folder keeps
    the formatted messages, records that are not valid UTF-8, every outcome as ranges
    of messages, and the surviving subscribers as a snapshot.
    """
    configure(spark)
    root = run_dir(spark, "notify_with_eviction")
    sent, total = bot.format_in_order(tables.topic_records(spark, tables_dir), root)
    stored, states = bot.stored_set(spark, tables_dir, root), tables.chat_states(spark, tables_dir)
    bot.deliver_ranges(sent, total, stored, bot.no_commands(spark), states, root)
    return timeline.deliveries(sent, spark.read.parquet(f"{root}/outcomes"))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chat, how many delivered messages it had already received."""
    configure(spark)
    results = tables.read_table(spark, tables_dir, "send_results")
    return delivery.repeated_deliveries(results, tables.topic_records(spark, tables_dir))


def fanout_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact replay: each message to those subscribed at its time."""
    configure(spark)
    records = tables.topic_records(spark, tables_dir)
    routed = tops.route_by_size(tops.route_by_topic(tops.decoded(records, ("timestamp",))))
    intervals = subscriber_jobs.subscriber_intervals(spark, tables_dir)
    out = delivery.fanout_as_of(routed, intervals)
    return out.select("topic", "partition", "offset", "subscriber_id", "mode", "body", "filename")


def post_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return posts.parse_post_lines(tables.post_chunks(spark, tables_dir))


def post_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts from the raw stream, each published once on the post topic.

    Lines that are not valid posts are set aside in the run's folder."""
    configure(spark)
    root = run_dir(spark, "post_topic")
    chunks = tables.post_chunks(spark, tables_dir)
    posts.rejected_lines(chunks).write.parquet(f"{root}/rejected")
    distinct = posts.distinct_posts(posts.parse_post_lines(chunks))
    return publish_rows(distinct, feeds.POST_TOPIC, root, value="text")


def failure_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return subs.failure_classes(tables.send_results(spark, tables_dir))


def pending_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delivery.pending_redeliveries(tables.send_results(spark, tables_dir))


def delivery_summary_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delivery.delivery_summary_per_record(tables.send_results(spark, tables_dir))


def chat_delivery_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delivery.chat_delivery_health(tables.send_results(spark, tables_dir))


def approx_distinct_chats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delivery.approx_distinct_chats_daily(tables.send_results(spark, tables_dir))


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delivery.delivery_latency_quantiles(
        tables.send_results(spark, tables_dir), tables.topic_records(spark, tables_dir)
    )
