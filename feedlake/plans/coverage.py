"""Jobs that set the landed news against the calendar events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import coverage
from feedlake.plans.ingest import news_articles
from feedlake.session import configure, run_dir
from feedlake.sources import tables


def trending_coins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins per day by how far their news coverage rises above the week before, with
    the number of events due that day."""
    configure(spark)
    events = coverage.event_symbols(tables.event_snapshots(spark, tables_dir))
    return coverage.trending_coins(coverage.article_symbols(news_articles(spark, tables_dir)), events)


def event_news_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar events with the news about their coins published around their date.

    The coins that articles name are stored first, as several steps read them."""
    configure(spark)
    path = f"{run_dir(spark, 'event_news_coverage')}/article_symbols"
    coverage.article_symbols(news_articles(spark, tables_dir)).write.parquet(path)
    events = coverage.event_symbols(tables.event_snapshots(spark, tables_dir))
    return coverage.event_coverage(events, spark.read.parquet(path))
