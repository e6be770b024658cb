"""Jobs that run again: on the same store, after an interruption, or after evictions."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from feedlake.plans import ingest
from feedlake.sources import tables

NOON = dt.datetime(2025, 3, 10, 12, 30)


def _busy_hour(spark, folder) -> dt.datetime:
    """A run time whose curated hour holds landed events."""
    hour = ingest.backfill_curated_events(spark, folder).groupBy("dt", "hr").count().orderBy(F.desc("count")).first()
    return dt.datetime.combine(hour.dt, dt.time(hour.hr, 30))


def test_curating_an_hour_again_replaces_it(spark, sf0001, scratch):
    store, now = os.path.join(scratch, "store"), _busy_hour(spark, sf0001)
    ingest.backfill_curated_events(spark, sf0001, store=store)
    before = spark.read.parquet(store).count()
    rows = ingest.curate_events_hour(spark, sf0001, now, store).count()
    again = ingest.curate_events_hour(spark, sf0001, now + dt.timedelta(minutes=1), store)
    assert rows == again.count() > 0
    assert {r.processed_time for r in again.select("processed_time").collect()} == {now + dt.timedelta(minutes=1)}
    assert spark.read.parquet(store).count() == before


@pytest.mark.parametrize("kind", ["events", "news"])
def test_hour_of_the_raw_lake_is_read_alone(spark, sf0001, scratch, kind):
    raw, now = os.path.join(scratch, "raw"), _busy_hour(spark, sf0001)
    ingest.ingest(ingest.classified_responses(spark, sf0001), raw)
    store = os.path.join(scratch, "store")
    api, endpoints = {
        r.kind: (r.api, [x.endpoint for x in tables.feed_catalog(spark, sf0001).where(F.col("kind") == r.kind).collect()])
        for r in tables.feed_catalog(spark, sf0001).collect()
    }[kind]
    got = ingest.curate_landed_hour(spark, raw, store, api, tuple(endpoints), now, kind)
    job = ingest.curate_events_hour if kind == "events" else ingest.curate_news_hour
    assert got.count() == job(spark, sf0001, now).count()


@pytest.fixture()
def blocked():
    """A made-up chat service: chats with an even id have blocked the bot."""

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        gone = rows["subscriber_id"] % 2 == 0
        errors = ["Forbidden: bot was blocked by the user" if g else None for g in gone]
        return pd.DataFrame({"ok": ~gone, "error": errors})

    return send
