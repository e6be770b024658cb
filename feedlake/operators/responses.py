"""Fetch responses: which landed, why others failed, and their parsed payloads.

A fetch is *landed* when its status is 200 and its body is exactly one JSON
value; every other fetch stays as a report row with a reason, so one failure
never stops the others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions.json import STRICT_JSON, is_json_object, is_json_value, json_text
from feedlake.functions.keys import landing_key


def is_landed(status: Column, payload: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False)) & is_json_value(payload)


def failure_reason(status: Column, payload: Column) -> Column:
    """'ok' when landed, 'transport' without a status, 'http' for another status,
    'not_json' for a 200 whose body is not one JSON value."""
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(status != 200, F.lit("http"))
        .when(is_json_value(payload), F.lit("ok"))
        .otherwise(F.lit("not_json"))
    )


def with_feed(responses: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Responses of known requests, with the request's feed and schedule.

    Requests must already hold one row per request_id.  Responses whose request
    is unknown are dropped (inner join).  Classify responses before this join: then
    payloads travel through it only where they are needed afterwards.
    """
    req = requests.select("request_id", "feed_id", "scheduled_at")
    cat = catalog.select("feed_id", "api", "endpoint", "kind")
    return responses.join(req, "request_id").join(cat, "feed_id", "left")


def classify(df: DataFrame) -> DataFrame:
    """Add ``landed`` and ``reason`` from ``status`` and ``payload``."""
    return df.withColumn("reason", failure_reason(F.col("status"), F.col("payload"))).withColumn(
        "landed", F.col("reason") == "ok"
    )


def not_json_bodies(classified: DataFrame) -> DataFrame:
    """Bodies of successful fetches that are not one JSON value, as they came; null where there was none."""
    return classified.where(F.col("reason") == "not_json").select(
        "response_id", "request_id", "api", "endpoint", "fetched_at", "payload"
    )


def retries(requests: DataFrame, classified: DataFrame, after: _dt.timedelta) -> DataFrame:
    """Every request whose first fetch failed, with its reason and what became of the second.

    ``classified`` needs no payload.  A request's fetches are ordered by time, then id.
    """
    attempt = F.struct("fetched_at", "response_id", "reason", "landed")
    order = Window.partitionBy("request_id").orderBy("fetched_at", "response_id")
    numbered = classified.select("request_id", attempt.alias("attempt"), F.row_number().over(order).alias("n"))
    known = numbered.where("n <= 2").join(requests.select("request_id").distinct(), "request_id", "left_semi")
    pairs = known.groupBy("request_id").agg(
        F.max(F.when(F.col("n") == 1, F.col("attempt"))).alias("first"),
        F.max(F.when(F.col("n") == 2, F.col("attempt"))).alias("second"),
    )
    state = F.when(F.col("second").isNull(), "unanswered").when(F.col("second.landed"), "recovered").otherwise("failed")
    return pairs.where(~F.col("first.landed")).select(
        "request_id", "first.reason", (F.col("first.fetched_at") + F.lit(after)).alias("due_at"),
        F.col("second.response_id").alias("retry_response_id"), state.alias("state"),
    )


def landing_report(classified: DataFrame) -> DataFrame:
    """One report row per response: its landing decision, reason and key."""
    key = F.when(
        F.col("landed"), landing_key(F.col("api"), F.col("endpoint"), F.col("fetched_at"))
    )
    return classified.select(
        "response_id",
        "request_id",
        "api",
        "endpoint",
        "fetched_at",
        "status",
        "landed",
        "reason",
        key.alias("landing_key"),
    )


def landed_of_kind(classified: DataFrame, kind: str) -> DataFrame:
    """Landed responses of feeds of ``kind`` whose body is a JSON object."""
    return classified.where(
        F.col("landed") & (F.col("kind") == kind) & is_json_object(F.col("payload"))
    )


def parse_event_pages(landed_events: DataFrame) -> DataFrame:
    """Event pages read with the declared envelope schema (never inferred).

    Keys match case-sensitively; a missing key or JSON null gives null;
    unknown keys are ignored.
    """
    page = F.from_json(F.col("payload"), schemas.EVENT_PAGE, STRICT_JSON)
    return landed_events.select(
        "response_id",
        "fetched_at",
        page.getField("body").alias("body"),
        page.getField("paging").alias("paging"),
        page.getField("source").alias("source"),
    )


def parse_news_pages(landed_news: DataFrame) -> DataFrame:
    """News pages read with the declared news schema."""
    page = F.from_json(F.col("payload"), schemas.NEWS_PAGE, STRICT_JSON)
    return landed_news.select(
        "response_id",
        "fetched_at",
        page.getField("source").alias("source"),
        page.getField("count").alias("count"),
        page.getField("articles").alias("articles"),
    )


def event_payload_rows(pages: DataFrame) -> DataFrame:
    """Parsed event pages with the body as canonical JSON text."""
    return pages.select(
        "response_id",
        "fetched_at",
        json_text(F.col("body")).alias("body_json"),
        "paging",
        "source",
    )


def lookback_hour(now: _dt.datetime, lag: _dt.timedelta = _dt.timedelta(minutes=2)):
    """The whole UTC hour holding ``now - lag``, as ``[start, end)``.

    This is not a ``lag``-long window: at 00:01:59 it selects the previous
    day's 23:00 hour.
    """
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    start = (now - lag).replace(minute=0, second=0, microsecond=0)
    return start, start + _dt.timedelta(hours=1)


def in_hour(ts: Column, start: _dt.datetime, end: _dt.datetime) -> Column:
    """``start <= ts < end`` with UTC literals, so the filter reaches the scan."""
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return (ts >= lo) & (ts < hi)


def reconcile_polls(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per scheduled poll with its attempts, landing and lag.

    Attempts are aggregated per request_id first (map-side combined), then
    joined to the requests, so a request with many retries is one row before
    the join.
    """
    us = F.unix_micros
    per_request = classified.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("landed").cast("int")).alias("any_landed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min(F.when(F.col("landed"), F.col("fetched_at"))).alias("first_landed_at"),
    )
    joined = requests.select("request_id", "feed_id", "scheduled_at").join(
        per_request, "request_id", "left"
    )
    return joined.select(
        "request_id",
        "feed_id",
        "scheduled_at",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("any_landed") == 1, F.lit(False)).alias("landed"),
        "first_fetched_at",
        (F.coalesce("attempts", F.lit(0)) > 1).alias("retried"),
        ((us(F.col("first_landed_at")) - us(F.col("scheduled_at"))) / F.lit(1e6))
        .cast("double")
        .alias("lag_seconds"),
    )


def feed_health_hourly(classified: DataFrame) -> DataFrame:
    """Per feed and fetch hour: attempts, landed, failures by kind, late landings."""
    status = F.col("status")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    late = F.col("fetched_at") > F.col("scheduled_at") + F.expr("INTERVAL 1 HOUR")
    return classified.groupBy("feed_id", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        n(F.col("landed")).alias("landed"),
        n(status.isNotNull() & (status != 200)).alias("http_errors"),
        n(status.isNull()).alias("transport_errors"),
        n((status == 200) & ~F.col("landed")).alias("not_json"),
        n(late).alias("late"),
    )


def news_articles(news_pages: DataFrame) -> DataFrame:
    """Each distinct article once, across all landed news pages, with the first
    and last fetch holding it and how many responses did.

    An article counts once per page, so a plain count combines before the shuffle."""
    arts = news_pages.select(
        "fetched_at", F.explode(F.array_distinct("articles")).alias("article")
    ).where(F.col("article").isNotNull())
    agg = arts.groupBy("article").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("responses"),
    )
    return agg.select(
        F.col("article").getField("id").alias("article_id"),
        "article",
        "first_fetched_at",
        "last_fetched_at",
        "responses",
    )


def schedule_adherence(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Per active feed and hour: polls scheduled, polls its interval asks for, and the gap.

    The hours run from the first scheduled poll to the last over all feeds; their
    bounds are two scalars, used as literals."""
    hour = F.date_trunc("hour", "scheduled_at")
    low, high = requests.agg(F.min(F.unix_seconds(hour)), F.max(F.unix_seconds(hour))).first()
    feeds = catalog.where(F.col("active") & (F.col("poll_seconds") > 0))
    hours = F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long"), F.lit(3600).cast("long"))
    wanted = feeds.select(
        "feed_id", (F.lit(3600.0) / F.col("poll_seconds")).alias("expected"), F.explode(hours).alias("at")
    ).withColumn("hour", F.timestamp_seconds("at"))
    counts = requests.groupBy("feed_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    scheduled = F.coalesce("n", F.lit(0)).cast("long")
    return wanted.join(counts, ["feed_id", "hour"], "left").select(
        "feed_id", "hour", scheduled.alias("scheduled"), "expected",
        F.greatest(F.col("expected") - scheduled, F.lit(0.0)).alias("missed"),
    )
