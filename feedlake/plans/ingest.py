"""Ingest and curation jobs: fetch reports, raw landing, curated stores.

The recorded fetch responses stand in for the HTTP transport: each response
row is one fetch attempt of a scheduled poll.  Curation writes to the ``store``
it is given, where a rerun replaces its hours; without one, and for other output,
jobs use a new folder per run in the session's checkpoint folder.  They return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import feeds, schemas
from feedlake.functions.json import json_text
from feedlake.functions.keys import landing_key
from feedlake.operators import curate as cur
from feedlake.operators import digest as dig
from feedlake.operators import responses as resp
from feedlake.operators.fetch import RETRY_AFTER
from feedlake.session import configure, run_dir
from feedlake.sources import lake, snapshots, tables

# Run time of the scheduled hourly curation, and of the full rebuild.
CURATE_NOW = _dt.datetime(2025, 3, 10, 12, 1, 30)
BACKFILL_NOW = _dt.datetime(2025, 4, 1, 0, 0, 0)


def classified_responses(
    spark: SparkSession, tables_dir: str, hour: tuple[_dt.datetime, _dt.datetime] | None = None
) -> DataFrame:
    """Responses of known polls, with feed, schedule, ``landed`` and ``reason``.

    With ``hour``, only responses fetched in ``[start, end)`` are read (the
    filter reaches the Parquet scan)."""
    responses = tables.poll_responses(spark, tables_dir)
    if hour is not None:
        responses = responses.where(resp.in_hour(F.col("fetched_at"), *hour))
    return resp.with_feed(
        resp.classify(responses), tables.poll_requests(spark, tables_dir), tables.feed_catalog(spark, tables_dir)
    )


def ingest(classified: DataFrame, raw_root: str, rejected_root: str | None = None) -> DataFrame:
    """Land every landed payload under ``raw_root`` and return the fetch report.

    Landing and report derive from the same deterministic classification, so
    the report shows exactly the responses that were landed.  Failures are
    report rows, never errors.  Bodies of successful fetches that are not JSON
    are set aside under ``rejected_root``, if given.
    """
    landed = classified.where(F.col("landed")).select("api", "endpoint", "fetched_at", "payload")
    lake.land_raw_json(landed, raw_root)
    if rejected_root:
        resp.not_json_bodies(classified).write.parquet(rejected_root)
    return resp.landing_report(classified)


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every scheduled poll, land successes as raw JSON lines, report all."""
    configure(spark)
    root = run_dir(spark, "ingest_feeds")
    return ingest(classified_responses(spark, tables_dir), f"{root}/raw", f"{root}/rejected")


def quarantined_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies that should be JSON but are not, kept as fetched in a folder of their own."""
    configure(spark)
    folder = f"{run_dir(spark, 'quarantined_bodies')}/rejected"
    bodies = resp.not_json_bodies(classified_responses(spark, tables_dir)).where(F.col("payload").isNotNull())
    bodies.write.parquet(folder)
    return spark.read.parquet(folder)


def retry_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed poll, fetched once more when due; what then succeeds is landed.

    The recorded responses stand in for the transport: a request's second one
    answers its retry.  ``operators.fetch`` keeps the retry table for a live one.
    """
    configure(spark)
    root = run_dir(spark, "retry_failed_fetches")
    classified = resp.classify(tables.poll_responses(spark, tables_dir))
    requests = tables.poll_requests(spark, tables_dir)
    resp.retries(requests, classified.drop("payload"), RETRY_AFTER).write.parquet(f"{root}/retries")
    found = spark.read.parquet(f"{root}/retries")
    recovered = found.where("state = 'recovered'").select(F.col("retry_response_id").alias("response_id"))
    landed = resp.with_feed(classified.join(recovered, "response_id"), requests, tables.feed_catalog(spark, tables_dir))
    lake.land_raw_json(landed.select("api", "endpoint", "fetched_at", "payload"), f"{root}/raw")
    return found


def poll_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled polls against their fetch attempts: missing, retried, landed, lag."""
    configure(spark)
    classified = resp.classify(tables.poll_responses(spark, tables_dir))
    return resp.reconcile_polls(tables.poll_requests(spark, tables_dir), classified)


def feed_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fetch health per feed."""
    configure(spark)
    responses = tables.poll_responses(spark, tables_dir)
    req = tables.poll_requests(spark, tables_dir).select("request_id", "feed_id", "scheduled_at")
    return resp.feed_health_hourly(resp.classify(responses).drop("payload").join(req, "request_id"))


def poll_schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled polls per active feed and hour against those its interval asks for."""
    configure(spark)
    requests = tables.read_table(spark, tables_dir, "poll_requests").select("request_id", "feed_id", "scheduled_at")
    return resp.schedule_adherence(tables.feed_catalog(spark, tables_dir), requests.distinct())


def raw_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few raw responses for inspection, in no set order (the limit is pushed
    into the scan, so only a few rows are read)."""
    configure(spark)
    return tables.poll_responses(spark, tables_dir).limit(n)


def event_pages(classified: DataFrame) -> DataFrame:
    return resp.parse_event_pages(resp.landed_of_kind(classified, feeds.KIND_EVENTS))


def news_pages(classified: DataFrame) -> DataFrame:
    return resp.parse_news_pages(resp.landed_of_kind(classified, feeds.KIND_NEWS))


def event_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event page read with the declared schema, body as canonical JSON."""
    configure(spark)
    return resp.event_payload_rows(event_pages(classified_responses(spark, tables_dir)))


def news_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct news articles across all landed news pages (both feed labels)."""
    configure(spark)
    return resp.news_articles(news_pages(classified_responses(spark, tables_dir)))


def curate_events(
    spark: SparkSession, classified: DataFrame, store: str, now: _dt.datetime
) -> DataFrame:
    """Curate the event pages in ``classified`` into ``store``, replacing the hours
    they cover, and return those hours as stored."""
    curated = cur.curate_event_pages(event_pages(classified), now)
    lake.write_hours(curated, store)
    return lake.read_store(spark, store, schemas.CURATED_EVENTS)


def curate_news(
    spark: SparkSession, classified: DataFrame, store: str, now: _dt.datetime
) -> DataFrame:
    curated = cur.curate_news_pages(news_pages(classified), now)
    lake.write_hours(curated, store)
    return lake.read_store(spark, store, schemas.CURATED_NEWS)


def _hour_rows(stored: DataFrame, start: _dt.datetime) -> DataFrame:
    return stored.where((F.col("dt") == F.lit(start.date())) & (F.col("hr") == start.hour))


def curate_events_hour(
    spark: SparkSession, tables_dir: str, now: _dt.datetime = CURATE_NOW, store: str | None = None
) -> DataFrame:
    """Scheduled curation of the event hour holding ``now`` minus two minutes.

    A missing or empty hour writes nothing and returns no rows."""
    configure(spark)
    start, end = resp.lookback_hour(now)
    store = store or run_dir(spark, "curated_events")
    stored = curate_events(spark, classified_responses(spark, tables_dir, (start, end)), store, now)
    return cur.curated_events_view(_hour_rows(stored, start))


def curate_news_hour(
    spark: SparkSession, tables_dir: str, now: _dt.datetime = CURATE_NOW, store: str | None = None
) -> DataFrame:
    """Scheduled curation of the news hour holding ``now`` minus two minutes."""
    configure(spark)
    start, end = resp.lookback_hour(now)
    store = store or run_dir(spark, "curated_news")
    stored = curate_news(spark, classified_responses(spark, tables_dir, (start, end)), store, now)
    return _hour_rows(stored, start)


def backfill_curated_events(
    spark: SparkSession, tables_dir: str, now: _dt.datetime = BACKFILL_NOW, store: str | None = None
) -> DataFrame:
    """Rebuild the curated event store for every fetch hour with landed pages."""
    configure(spark)
    store = store or run_dir(spark, "curated_events")
    stored = curate_events(spark, classified_responses(spark, tables_dir), store, now)
    return cur.curated_events_view(stored)


def backfill_curated_news(
    spark: SparkSession, tables_dir: str, now: _dt.datetime = BACKFILL_NOW, store: str | None = None
) -> DataFrame:
    """Rebuild the curated news store for every fetch hour with landed pages."""
    configure(spark)
    store = store or run_dir(spark, "curated_news")
    return curate_news(spark, classified_responses(spark, tables_dir), store, now)


def compact_curated_events(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Compact the append-only event store: pages appended again by later runs of
    the same hour collapse to their earliest stamp.

    The compacted hours are a new version of ``store``.  Readers take the newest
    finished version, so all hours switch at once and a run that breaks off changes
    nothing."""
    configure(spark)
    store = store or run_dir(spark, "compacted_events")
    compacted = dig.compact_pages(tables.event_snapshots(spark, tables_dir))
    snapshots.write_snapshot(compacted, store, partition_by=("dt", "hr"))
    return cur.curated_events_view(snapshots.read_latest(spark, store, schemas.CURATED_EVENTS))


def repair_curated_events(
    spark: SparkSession, tables_dir: str, additions: str | None = None, now: _dt.datetime = BACKFILL_NOW
) -> DataFrame:
    """Audit the curated event store against the landed responses, and add the pages it lacks.

    Missing pages are appended, stamped ``now``, to their hours under ``additions``,
    a store that is read together with the curated one, whose files stay as they
    are.  Without it they go to the run's own folder.  Returns the pages that only
    one side held before."""
    configure(spark)
    root = run_dir(spark, "repair_curated_events")
    stored = tables.event_snapshots(spark, tables_dir)
    if additions and lake.exists(spark, additions):
        stored = stored.unionByName(lake.read_store(spark, additions, schemas.CURATED_EVENTS))
    landed = cur.with_fetch_hour(event_pages(classified_responses(spark, tables_dir)))
    cur.page_differences(landed, stored).write.parquet(f"{root}/differences")
    found = spark.read.parquet(f"{root}/differences")
    missing = cur.stamp_processed_time(found.where("state = 'not_stored'").drop("state"), now)
    lake.append_hours(missing, additions or f"{root}/additions")
    return found.select("dt", "hr", json_text(F.col("body")).alias("body_json"), "paging", "state")


def fetch_and_land(
    spark: SparkSession,
    requests: DataFrame,
    make_transport,
    root: str,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Fetch every request with a live transport, then land the successes.

    The fetched responses are written once to ``<root>/responses`` before
    anything branches on them: a rerun task could fetch again and get another
    answer, and both the landing and the report must see the same fetch.
    Successes are landed under ``<root>/raw``; the report keeps every fetch.
    """
    from feedlake.operators.fetch import api_fetch, split_fetch_errors

    responses_root = f"{root}/responses"
    api_fetch(requests, make_transport, headers).write.mode("errorifexists").parquet(responses_root)
    fetched = spark.read.parquet(responses_root)
    ok, _failed = split_fetch_errors(fetched)
    lake.land_raw_json(ok.select("api", "endpoint", "fetched_at", "payload"), f"{root}/raw")
    return fetched.select(
        "request_id",
        "api",
        "endpoint",
        "fetched_at",
        "status",
        F.col("error").isNull().alias("landed"),
        "error",
        F.when(F.col("error").isNull(), landing_key(F.col("api"), F.col("endpoint"), F.col("fetched_at")))
        .alias("landing_key"),
    )


def curate_landed_hour(
    spark: SparkSession,
    raw_root: str,
    store: str,
    api: str,
    endpoints: tuple[str, ...],
    now: _dt.datetime,
    kind: str = feeds.KIND_EVENTS,
) -> DataFrame:
    """Curate one fetch hour straight from the landed raw JSON lake.

    Reads only the hour of ``now`` minus two minutes for the feed's endpoint
    labels (partition filters on api, endpoint, dt and hr), with the declared
    page schema; drops the serving node (events only), keeps one row per
    distinct page, stamps ``now`` and replaces that hour in ``store``.  A
    missing hour writes nothing and returns no rows.
    """
    configure(spark)
    start, _end = resp.lookback_hour(now)
    events = kind == feeds.KIND_EVENTS
    schema = schemas.EVENT_PAGE if events else schemas.NEWS_PAGE
    pages = None
    for endpoint in endpoints:
        part = lake.scan_json_hour(spark, raw_root, api, endpoint, start, schema)
        pages = part if pages is None else pages.unionByName(part)
    content = ["body", "paging"] if events else ["source", "count", "articles"]
    pages = cur.drop_fields(pages, "source") if events else pages
    distinct = cur.dedup_rows(pages.select("dt", "hr", *content), ["dt", "hr", *content])
    curated = cur.stamp_processed_time(distinct, now).select(*content, "processed_time", "dt", "hr")
    lake.write_hours(curated, store)
    stored = lake.read_store(spark, store, schemas.CURATED_EVENTS if events else schemas.CURATED_NEWS)
    return _hour_rows(stored, start)
