"""News coverage of coins and calendar events.

Coin symbols are compared with a-z counting as A-Z and nothing trimmed.  Only
narrow rows (ids, days, symbols) reach a shuffle; article texts and event pages
stay at the scan side.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.digest import UNIX_SECONDS, event_date

# Days before a day that its coverage is compared with.
TREND_DAYS = 7
# Days between an event and an article that covers it, at most.
COVERAGE_DAYS = 3
# Articles of one symbol and day that meet its events in one join key.
SLICE_ARTICLES = 10_000


def capitals(symbol: Column) -> Column:
    return F.translate(symbol, ascii_lowercase, ascii_uppercase)


def article_symbols(articles: DataFrame) -> DataFrame:
    """Distinct (article_id, day, symbol) of articles (column ``article``).

    Articles without id, publication time or tags, and empty tags, give nothing; a
    time outside the years 1 to 9999 counts as missing."""
    article = F.col("article")
    tags = articles.where(article.id.isNotNull() & article.published_on.between(*UNIX_SECONDS)).select(
        article.id.alias("article_id"),
        F.to_date(F.timestamp_seconds(article.published_on)).alias("day"),
        F.explode(F.split(capitals(article.tags), r"\|")).alias("symbol"),
    )
    return tags.where("symbol != ''").distinct()


def event_symbols(curated: DataFrame) -> DataFrame:
    """Distinct (event_id, event_date, symbol) of listed events, for every coin of an event.

    Events without id or readable date, and coins without symbol, give nothing."""
    events = curated.select(F.explode("body").alias("event")).select(
        F.col("event.id").alias("event_id"),
        event_date(F.col("event.date_event")).cast("date").alias("event_date"),
        F.explode("event.coins.symbol").alias("symbol"),
    )
    return (
        events.where("event_id is not null and event_date is not null and symbol != ''")
        .withColumn("symbol", capitals(F.col("symbol")))
        .distinct()
    )


def trending_coins(articles: DataFrame, events: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Coins per day, ranked by how far their articles rise above the ``days`` days before.

    ``articles`` and ``events`` are as ``article_symbols`` and ``event_symbols``
    give them.  Each article counts on its own day and, as earlier coverage, on the
    days after; it is made distinct per (day, symbol, article) first, so a popular
    coin spreads over its articles."""
    later = F.posexplode(F.sequence("day", F.date_add("day", days))).alias("age", "day")
    seen = articles.select("article_id", "symbol", later).groupBy("day", "symbol", "article_id").agg(
        F.max((F.col("age") == 0).cast("long")).alias("now"), F.max((F.col("age") > 0).cast("long")).alias("before")
    )
    counts = seen.groupBy("day", "symbol").agg(
        F.sum("now").alias("articles"), F.sum("before").alias("articles_before")
    )
    due = events.groupBy(F.col("event_date").alias("day"), "symbol").agg(F.count("*").alias("events"))
    ranked = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("articles"), "symbol")
    return (
        counts.where("articles > 0")
        .withColumn("rise", days * F.col("articles") - F.col("articles_before"))
        .join(due, ["day", "symbol"], "left")
        .select(
            "day", "symbol", "articles", "articles_before", "rise",
            F.row_number().over(ranked).cast("long").alias("position"),
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        )
    )


def event_coverage(
    events: DataFrame, articles: DataFrame, days: int = COVERAGE_DAYS, slice_articles: int = SLICE_ARTICLES
) -> DataFrame:
    """Events with the articles that name one of their coins within ``days`` days.

    Events are copied to the days around them, so this is an equi-join on symbol and
    day.  A symbol's day with many articles is cut into slices of about
    ``slice_articles``, and its events are copied to each, so that no task makes all
    pairs of a popular coin."""
    slices = articles.groupBy("symbol", "day").agg(
        F.ceil(F.count("*") / slice_articles).cast("int").alias("slices")
    )
    around = events.select(
        "event_id", "event_date", "symbol",
        F.explode(F.sequence(F.date_sub("event_date", days), F.date_add("event_date", days))).alias("day"),
    )
    # Symbols and days without articles drop out here.
    wanted = around.join(slices, ["symbol", "day"]).select(
        "event_id", "event_date", "symbol", "day", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    )
    dealt = articles.join(slices, ["symbol", "day"]).withColumn(
        "slice", F.pmod(F.xxhash64("article_id"), F.col("slices")).cast("int")
    )
    return wanted.join(dealt, ["symbol", "day", "slice"]).select(
        "event_id", "event_date", "article_id", F.date_diff("day", "event_date").alias("days_after")
    ).distinct()
