"""News coverage, store repair and the whole chain against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from feedlake.operators import coverage as ops
from feedlake.plans import chain, coverage, digest, ingest, notify
from feedlake.sources import tables

FOLDERS = ["sf0.001", "odd"]


def _capitals(text: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in text)


def _articles(spark, folder) -> set:
    """(article id, day, symbol)"""
    found = set()
    for r in ingest.news_articles(spark, folder).collect():
        a = r.article
        if a.id is not None and a.published_on is not None and a.tags is not None:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=a.published_on)).date()
            found |= {(a.id, day, _capitals(tag)) for tag in a.tags.split("|") if tag}
    return found


def _events(spark, folder) -> set:
    """(event id, date, symbol)"""
    dates = digest.event_items(spark, folder).select("timestamp", "event_date").distinct().collect()
    date_of = {r.timestamp: r.event_date for r in dates}
    found = set()
    for page in tables.event_snapshots(spark, folder).select("body").collect():
        for e in page.body or []:
            if e is not None and e.id is not None and date_of[e.date_event]:
                day = dt.date.fromisoformat(date_of[e.date_event])
                found |= {(e.id, day, _capitals(c.symbol)) for c in e.coins or [] if c and c.symbol}
    return found


@pytest.mark.parametrize("name", FOLDERS)
def test_trending_coins_equal_plain_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    ids = defaultdict(set)
    for article, day, symbol in _articles(spark, folder):
        ids[day, symbol].add(article)
    due = Counter((day, symbol) for _, day, symbol in _events(spark, folder))
    per_day = defaultdict(list)
    for (day, symbol), now in ids.items():
        before = set().union(*(ids.get((day - dt.timedelta(days=n), symbol), ()) for n in range(1, 8)))
        per_day[day].append((len(before) - 7 * len(now), -len(now), symbol, len(before)))
    want = Counter(
        (day.isoformat(), symbol, -minus, before, -fall, position, due[day, symbol])
        for day, rows in per_day.items()
        for position, (fall, minus, symbol, before) in enumerate(sorted(rows), 1)
    )
    assert want and oracle.rows_of_spark(coverage.trending_coins_daily(spark, folder)) == want


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_event_coverage_equals_a_plain_match(spark, data_root, name):
    folder = os.path.join(data_root, name)
    by_symbol = defaultdict(set)
    for article, day, symbol in _articles(spark, folder):
        by_symbol[symbol].add((article, day))
    want = {
        (event, date.isoformat(), article, (day - date).days)
        for event, date, symbol in _events(spark, folder)
        for article, day in by_symbol[symbol]
        if abs((day - date).days) <= 3
    }
    assert oracle.rows_of_spark(coverage.event_news_coverage(spark, folder)) == Counter(want)
    assert want or name == "odd"


def test_a_popular_coin_is_matched_in_slices(spark):
    day = dt.date(2025, 3, 5)
    events = spark.createDataFrame([(1, day, "KVX"), (2, day, "ABC")], "event_id long, event_date date, symbol string")
    articles = spark.createDataFrame([(i, day, "KVX") for i in range(50)], "article_id long, day date, symbol string")
    got = ops.event_coverage(events, articles, slice_articles=7)
    assert oracle.rows_of_spark(got) == Counter((1, "2025-03-05", i, 0) for i in range(50))


@pytest.mark.parametrize("name", FOLDERS)
def test_repair_adds_each_missing_page_once(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    page = ["dt", "hr", "body_json", "paging"]
    landed = set(oracle.rows_of_spark(ingest.backfill_curated_events(spark, folder).select(page)))
    stored = set(oracle.rows_of_spark(ingest.compact_curated_events(spark, folder).select(page)))
    additions = os.path.join(scratch, "additions")
    first = oracle.rows_of_spark(ingest.repair_curated_events(spark, folder, additions))
    assert first == Counter([(*p, "not_stored") for p in landed - stored] + [(*p, "not_landed") for p in stored - landed])
    again = oracle.rows_of_spark(ingest.repair_curated_events(spark, folder, additions))
    assert again == Counter((*p, "not_landed") for p in stored - landed)


@pytest.mark.parametrize("name", FOLDERS)
def test_chain_gives_the_messages_of_its_steps(spark, data_root, name):
    folder = os.path.join(data_root, name)
    stored = tables.read_table(spark, folder, "event_snapshots").limit(0)
    body = stored.schema["body"].dataType
    pages = ingest.backfill_curated_events(spark, folder).select(F.from_json("body_json", body).alias("body"))
    want = Counter(("event-digests", r.value) for r in digest.ops.event_digest(pages).collect())
    posts = notify.post_stream_ingest(spark, folder).where("text is not null")
    want += Counter(("post-stream", r.text) for r in posts.collect())
    got = chain.feeds_to_messages(spark, folder).collect()
    assert {(r.topic, r.value): r.messages for r in got} == want and len(got) == len(want)
    assert all(r.body == r.value for r in got if r.mode == "attachment" and r.topic == "post-stream")
    assert all((r.filename is None) == (r.mode == "inline") for r in got)
