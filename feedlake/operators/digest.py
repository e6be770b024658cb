"""Digest operators: curated event pages to one-line messages and event metrics.

All of these are pure DataFrame -> DataFrame steps built from JVM expressions;
no Python runs per row.  Aggregations use partial (map-side) aggregation, so a
hot key such as a popular coin is combined before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.digest import (
    article_label,
    digest_message,
    event_date,
    event_label,
    event_summary,
    first_coin_symbol,
    iso_instant,
    utc_text,
)
from feedlake.functions.json import json_text


def explode_envelope(df: DataFrame, col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the ``col`` array, as column ``event``.

    A null or empty array gives no rows (the non-outer explode)."""
    return df.select(*keep, F.explode(col).alias("event"))


def envelope_or_flat(df: DataFrame, col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Events as column ``event``: exploded from ``col`` when the table holds
    envelopes, otherwise each row taken whole as one event.

    The branch is decided from the schema when the plan is built."""
    if col in df.columns:
        return explode_envelope(df, col, keep)
    fields = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.struct(*fields).alias("event"))


def project_event_fields(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The three fields a digest reads: ``timestamp`` (date_event as given),
    ``title_en`` and ``symbol`` (first coin's symbol)."""
    ev = F.col("event")
    return events.select(
        *keep,
        ev.getField("date_event").alias("timestamp"),
        ev.getField("title").getField("en").alias("title_en"),
        first_coin_symbol(ev.getField("coins")).alias("symbol"),
    )


def render_digest(projected: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``event_date``, ``summary`` and ``value`` (the message) to projected events."""
    date = event_date(F.col("timestamp"))
    summary = event_summary(date, event_label(F.col("title_en"), F.col("symbol")))
    return projected.select(
        *keep,
        "timestamp",
        "title_en",
        "symbol",
        date.alias("event_date"),
        summary.alias("summary"),
    ).withColumn("value", digest_message(F.col("timestamp"), F.col("summary")))


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """A few rows for inspection: any ``n`` rows (the limit is pushed into the
    scan), or the first ``n`` in ``order_by`` order for a repeatable sample
    (a top-k, merged from per-task candidates)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key (partial aggregation, then one shuffle on the key)."""
    return df.dropDuplicates(keys)


def event_digest(curated: DataFrame, col: str = "body") -> DataFrame:
    """Distinct digest messages of every listed event in the curated store.

    Works on enveloped pages (``body`` arrays) and on flat event rows alike.
    Repeated pages and distinct events that render alike give one message.
    """
    events = envelope_or_flat(curated, col)
    rendered = render_digest(project_event_fields(events))
    return dedup_by_key(rendered.select("value"), ["value"])


def news_digest(pages: DataFrame) -> DataFrame:
    """Distinct one-line messages of every article on the news pages.

    Like an event's message: the article's UTC time, then its date and label."""
    articles = pages.select(F.explode("articles").alias("article")).where("article is not null")
    timed = articles.select(
        utc_text(F.col("article.published_on")).alias("timestamp"),
        article_label(F.col("article.title"), F.col("article.tags")).alias("label"),
    )
    summary = event_summary(F.substring("timestamp", 1, 10), F.col("label"))
    return dedup_by_key(timed.select(digest_message(F.col("timestamp"), summary).alias("value")), ["value"])


def event_items(curated: DataFrame) -> DataFrame:
    """One row per listed event of every page, repeats included, with its
    projected fields and rendered message."""
    keep = ("dt", "hr", "processed_time")
    events = explode_envelope(curated, "body", keep).withColumn(
        "event_id", F.col("event").getField("id")
    )
    projected = project_event_fields(events, keep + ("event_id",))
    return render_digest(projected, keep + ("event_id",))


_ITEM_FIELDS = (
    "can_occur_before",
    "categories",
    "coins",
    "date_event",
    "source",
    "title",
    "votes",
)


def event_item_dedup(curated: DataFrame) -> DataFrame:
    """Each distinct listed event once, with when it was first and last stored
    and on how many pages.

    Elements equal in every field (nested arrays in order, null equal to null)
    collapse; null elements are skipped.  A page holding an element twice counts
    once, so each page contributes its distinct elements only.
    """
    per_page = curated.select(
        "processed_time",
        F.explode(F.array_distinct(F.filter("body", lambda e: e.isNotNull()))).alias("e"),
    )
    agg = per_page.groupBy("e").agg(
        F.min("processed_time").alias("first_seen"),
        F.max("processed_time").alias("last_seen"),
        F.count(F.lit(1)).alias("pages"),
    )
    e = F.col("e")
    return agg.select(
        e.getField("id").alias("event_id"),
        *[e.getField(f).alias(f) for f in _ITEM_FIELDS],
        "first_seen",
        "last_seen",
        "pages",
    )


def _count_where(arr: Column, pred) -> Column:
    return F.coalesce(F.size(F.filter(arr, pred)), F.lit(0)).cast("long")


def event_field_quality(curated: DataFrame) -> DataFrame:
    """Per stored hour, counts of listed events with missing or bad fields.

    Counts are taken per page with array filters (no explode), then summed per
    hour, so each page is read once and hot hours are combined map-side.
    """
    body = F.col("body")

    def title_en(e: Column) -> Column:
        return e.getField("title").getField("en")

    per_page = curated.select(
        "dt",
        "hr",
        F.coalesce(F.size(body), F.lit(0)).cast("long").alias("items"),
        _count_where(body, lambda e: title_en(e).isNull()).alias("null_title"),
        _count_where(
            body, lambda e: F.coalesce(F.size(e.getField("coins")), F.lit(0)) == 0
        ).alias("no_coin"),
        _count_where(body, lambda e: e.getField("date_event").isNull()).alias("null_date"),
        _count_where(
            body,
            lambda e: e.getField("date_event").isNotNull()
            & iso_instant(e.getField("date_event")).isNull(),
        ).alias("bad_date"),
        _count_where(
            body, lambda e: F.coalesce(title_en(e).rlike(r"(?U)^\s|\s$"), F.lit(False))
        ).alias("padded_title"),
    )
    cols = ["items", "null_title", "no_coin", "null_date", "bad_date", "padded_title"]
    return per_page.groupBy("dt", "hr").agg(*[F.sum(c).alias(c) for c in cols])


def curate_amplification(curated: DataFrame) -> DataFrame:
    """Write amplification per stored hour: rows appended, distinct pages,
    distinct event ids, and appended / distinct pages."""
    pages = curated.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("appended"),
        F.count_distinct(F.struct("body", "paging")).alias("distinct_pages"),
    )
    ids = (
        curated.select("dt", "hr", F.explode("body.id").alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("dt", "hr")
        .agg(F.count_distinct("id").alias("distinct_events"))
    )
    return (
        pages.join(ids, ["dt", "hr"], "left")
        .select(
            "dt",
            "hr",
            "appended",
            "distinct_pages",
            F.coalesce("distinct_events", F.lit(0)).cast("long").alias("distinct_events"),
            (F.col("appended") / F.col("distinct_pages")).cast("double").alias("amplification"),
        )
    )


def body_json(body: Column) -> Column:
    """A page body in its canonical JSON text: every declared key in declared
    order, nulls written, no white space outside strings."""
    return json_text(body, keep_nulls=True)


def compact_pages(curated: DataFrame) -> DataFrame:
    """One row per distinct (dt, hr, body, paging): pages appended again by later
    runs of the same hour collapse to their earliest processed_time.  Rows of
    different hours stay apart."""
    agg = curated.groupBy("dt", "hr", "body", "paging").agg(
        F.min("processed_time").alias("processed_time")
    )
    return agg.select("body", "paging", "processed_time", "dt", "hr")


def upcoming_events(curated: DataFrame, now: _dt.datetime, days: int) -> DataFrame:
    """Events dated within ``days`` days from ``now``, by their newest listing.

    Only listings stored by ``now`` count.  Per event id the newest decides, equal
    times by the listing's text, so an event moved out of the range is gone.
    Listings are rendered first, so the shuffle carries few columns."""
    at = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    listed = explode_envelope(curated.where(F.col("processed_time") <= at), "body", ("processed_time",))
    keyed = listed.where(F.col("event.id").isNotNull()).select(
        "processed_time",
        "event",
        F.col("event.id").alias("event_id"),
        F.col("event.votes").alias("votes"),
        json_text(F.col("event")).alias("listing"),
    )
    keep = ("processed_time", "event_id", "votes", "listing")
    rendered = render_digest(project_event_fields(keyed, keep), keep)
    newest = rendered.groupBy("event_id").agg(
        F.max(F.struct("processed_time", "listing", "event_date", "summary", "votes")).alias("n")
    )
    first = now.date()
    return newest.select(
        "event_id", F.col("n.event_date").cast("date").alias("event_date"), "n.summary", "n.votes"
    ).where(F.col("event_date").between(F.lit(first), F.lit(first + _dt.timedelta(days=days - 1))))
