"""Delivery replay with eviction, repeated deliveries, poll adherence and the
agenda against plain Python over the same tables, and what publishing jobs store."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from feedlake.plans import digest, ingest, notify
from feedlake.sources import tables

FOLDERS = ["sf0.001", "odd"]


def _rows(spark, folder, name, *columns):
    return tables.read_table(spark, folder, name).select(*columns).collect()


def _is_text(value) -> bool:
    try:
        bytes(value).decode()
    except UnicodeDecodeError:
        return False
    return True


@pytest.mark.parametrize("name", FOLDERS)
def test_repeated_deliveries_equal_plain_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    key = ("topic", "partition", "offset")
    values = {tuple(r)[:3]: bytes(r.value) for r in _rows(spark, folder, "topic_records", *key, "value")}
    sent = {tuple(r)[:4] for r in _rows(spark, folder, "send_results", *key, "chat_id", "ok") if r.ok}
    had = defaultdict(list)
    for *record, chat in sent:
        if tuple(record) in values:
            had[chat].append(values[tuple(record)])
    want = Counter((chat, len(v), len(set(v)), len(v) - len(set(v))) for chat, v in had.items())
    assert oracle.rows_of_spark(notify.repeated_deliveries(spark, folder)) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_poll_adherence_equals_plain_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    hour = dt.timedelta(hours=1)
    polls = {tuple(r) for r in _rows(spark, folder, "poll_requests", "request_id", "feed_id", "scheduled_at")}
    counts = Counter((feed, at.replace(minute=0, second=0, microsecond=0)) for _, feed, at in polls)
    low, high = min(at for _, at in counts), max(at for _, at in counts)
    want = Counter()
    for feed in _rows(spark, folder, "feed_catalog", "feed_id", "active", "poll_seconds"):
        at = low
        while feed.active and (feed.poll_seconds or 0) > 0 and at <= high:
            n, expected = counts[feed.feed_id, at], 3600 / feed.poll_seconds
            want[feed.feed_id, at.isoformat(), n, round(expected, 6), round(max(0.0, expected - n), 6)] += 1
            at += hour
    assert oracle.rows_of_spark(ingest.poll_schedule_adherence(spark, folder)) == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_agenda_takes_the_newest_listing(spark, data_root, name):
    folder = os.path.join(data_root, name)
    newest = {}
    items = digest.event_items(spark, folder).where("event_id is not null").select(
        "event_id", "processed_time", "event_date", "summary"
    )
    for r in items.collect():
        if r.processed_time <= digest.AGENDA_NOW:
            at, seen = newest.get(r.event_id, (r.processed_time, set()))
            if r.processed_time >= at:
                newest[r.event_id] = (r.processed_time, (seen if r.processed_time == at else set()) | {r[2:]})
    got = {r.event_id: (r.event_date.isoformat(), r.summary) for r in digest.upcoming_events(spark, folder).collect()}
    days = [f"2025-03-{d}" for d in range(15, 22)]
    # Listings of one time can differ; the text decides between them.
    assert all(pair in newest[event][1] for event, pair in got.items())
    certain = {event for event, (_, seen) in newest.items() if all(date in days for date, _ in seen)}
    possible = {event for event, (_, seen) in newest.items() if any(date in days for date, _ in seen)}
    assert certain <= set(got) <= possible


def test_digests_are_published_once_each(spark, sf001, scratch):
    returned = digest.digest_unpublished(spark, sf001, topic_root=scratch)
    published = spark.read.parquet(f"{scratch}/topic=event-digests").select(F.col("value").cast("string"))
    assert oracle.rows_of_spark(published) == oracle.rows_of_spark(returned)


def _newest_run(spark, job):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    runs = glob.glob(os.path.join(root, "feedlake-runs", f"{job}-*"))
    return max(runs, key=os.path.getmtime)
