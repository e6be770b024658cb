"""The whole chain in one job: from fetched responses and raw post chunks to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import feeds
from feedlake.operators import digest as dig
from feedlake.operators import topics
from feedlake.plans import ingest
from feedlake.plans.digest import DIGEST_READ
from feedlake.plans.notify import post_stream_ingest
from feedlake.session import configure, run_dir
from feedlake.sources import lake
from feedlake.sources.topics import publish_rows


def feeds_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and curate every response, publish digests and posts, and format them.

    One row per distinct message of a topic, with how many messages carry it.  The
    run's folder keeps the fetch report, raw and rejected bodies, both curated
    stores and what was published.  Each step reads what the one before it stored,
    so the responses are classified once and a lost executor costs one step's tasks.
    """
    configure(spark)
    root = run_dir(spark, "feeds_to_messages")
    ingest.classified_responses(spark, tables_dir).write.parquet(f"{root}/responses")
    responses = spark.read.parquet(f"{root}/responses")
    ingest.ingest(responses, f"{root}/raw", f"{root}/rejected").write.parquet(f"{root}/report")
    ingest.curate_events(spark, responses, f"{root}/curated/events", ingest.BACKFILL_NOW)
    ingest.curate_news(spark, responses, f"{root}/curated/news", ingest.BACKFILL_NOW)

    # News pages have no body, so they give no digest.
    curated = lake.scan_parquet_recursive(spark, f"{root}/curated", DIGEST_READ)
    digests = publish_rows(dig.event_digest(curated), feeds.DIGEST_TOPIC, f"{root}/digests")
    posts = post_stream_ingest(spark, tables_dir).where("text is not null")
    published = digests.select(F.lit(feeds.DIGEST_TOPIC).alias("topic"), F.col("value").alias("text")).unionByName(
        posts.select(F.lit(feeds.POST_TOPIC).alias("topic"), "text")
    )
    messages = published.groupBy("topic", "text").agg(F.count("*").alias("messages"))
    return topics.route_by_size(topics.route_by_topic(messages)).select(
        "topic", F.col("text").alias("value"), "messages", "mode", "body", "filename"
    )
