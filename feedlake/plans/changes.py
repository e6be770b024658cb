"""Jobs that watch the feeds: changed events, missed items and changed formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import feeds
from feedlake.operators import changes
from feedlake.operators import responses as resp
from feedlake.plans.ingest import classified_responses, event_pages, news_pages
from feedlake.session import configure, run_dir
from feedlake.sources import tables


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every calendar event: its message, and from when to when it was listed so.

    Tells subscribers that an event's date, title or coin has changed."""
    configure(spark)
    return changes.event_versions(changes.event_listings(event_pages(classified_responses(spark, tables_dir))))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive pages of a feed that share no item, so that items between them may have been missed."""
    configure(spark)
    root = run_dir(spark, "feed_gaps")
    classified = classified_responses(spark, tables_dir)
    gaps = []
    for kind, pages, items in (
        (feeds.KIND_EVENTS, event_pages(classified), "body"),
        (feeds.KIND_NEWS, news_pages(classified), "articles"),
    ):
        changes.page_items(pages, items).write.parquet(f"{root}/{kind}")
        found = changes.page_gaps(spark.read.parquet(f"{root}/{kind}"))
        gaps.append(found.select(F.lit(kind).alias("kind"), "*"))
    return gaps[0].unionByName(gaps[1])


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type that each feed's responses have held, and when, to notice changed formats."""
    configure(spark)
    landed = resp.classify(tables.poll_responses(spark, tables_dir)).where("landed")
    return changes.format_history(landed, tables.poll_requests(spark, tables_dir))
