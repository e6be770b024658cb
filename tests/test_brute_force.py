"""Jobs without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import datetime
import html
import json
import math
import os
from collections import Counter, defaultdict

import pytest

import brute
import oracle
from feedlake.plans import ingest, notify

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _rows(df):
    return Counter(tuple(oracle.norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_render_and_size_routing(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    recs = brute.table(d, "topic_records")
    shown, routed = Counter(), Counter()
    for r in recs:
        text = brute.decode(r["value"])
        if text is None:
            continue
        disp = brute.display(r["topic"], text)
        shown[(r["topic"], r["partition"], r["offset"], disp)] += 1
        routed[(r["topic"], r["partition"], r["offset"], *brute.route(disp))] += 1
    assert _rows(notify.render_messages(spark, d)) == shown
    assert _rows(notify.size_routing(spark, d)) == routed


def test_size_boundaries(spark):
    from pyspark.sql import functions as F

    from feedlake.operators.topics import route_by_size

    texts = ["a" * 4000, "&" * 800, "a" * 4001, "&" * 801, "\U0001F600" * 4000, "<a&\"'>"]
    df = spark.createDataFrame([(t,) for t in texts], "display string")
    got = route_by_size(df).select("mode", "filename", F.length("body")).collect()
    assert [r[0] for r in got] == ["inline", "inline", "attachment", "attachment", "inline", "inline"]
    assert got[0][2] == 4011 and got[1][2] == 4011 and got[4][2] == 4011
    body = route_by_size(df).collect()[5]["body"]
    assert body == "<pre>&lt;a&amp;&quot;&#x27;&gt;</pre>"


@pytest.mark.parametrize("folder", FOLDERS)
def test_post_lines_and_posts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = brute.post_lines(brute.table(d, "post_chunks"))
    assert _rows(notify.post_lines_parse(spark, d)) == Counter(tuple(oracle.norm(v) for v in r) for r in lines)
    first = {}
    copies = Counter()
    for chunk_id, _conn, received, line_no, pid, author, text in lines:
        key = (received, chunk_id, line_no)
        copies[pid] += 1
        if pid not in first or key < first[pid][0]:
            first[pid] = (key, author, text)
    want = Counter(
        tuple(oracle.norm(v) for v in (pid, a, t, k[0], copies[pid])) for pid, (k, a, t) in first.items()
    )
    assert _rows(notify.post_stream_ingest(spark, d)) == want


def _landed_pages(d, kind):
    reqs = {r["request_id"]: r["feed_id"] for r in brute.table(d, "poll_requests")}
    kinds = {r["feed_id"]: r["kind"] for r in brute.table(d, "feed_catalog")}
    out = []
    for r in brute.table(d, "poll_responses"):
        if r["request_id"] not in reqs or kinds.get(reqs[r["request_id"]]) != kind or r["status"] != 200:
            continue
        try:
            v = brute.strict_json(r["payload"])
        except (ValueError, TypeError):
            continue
        if isinstance(v, dict):
            out.append((r, v))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_payload_parse(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = Counter()
    for r, v in _landed_pages(d, "events"):
        body = v.get("body") if isinstance(v.get("body"), list) else None
        paging = brute.project(v.get("paging"), {"page": None, "max": None, "total": None})
        want[oracle.norm((r["response_id"], r["fetched_at"], brute.body_json(body), paging, v.get("source")))] += 1
    got = Counter(oracle.norm(tuple(x)) for x in ingest.event_payload_parse(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_news_articles(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    agg = {}
    for r, v in _landed_pages(d, "news"):
        arts = v.get("articles") if isinstance(v.get("articles"), list) else []
        for a in arts:
            if not isinstance(a, dict):
                continue
            art = tuple(a.get(k) for k in brute.ARTICLE_KEYS)
            e = agg.setdefault(art, [r["fetched_at"], r["fetched_at"], set()])
            e[0] = min(e[0], r["fetched_at"])
            e[1] = max(e[1], r["fetched_at"])
            e[2].add(r["response_id"])
    want = Counter(
        oracle.norm((art[0], dict(zip(brute.ARTICLE_KEYS, art)), lo, hi, len(ids)))
        for art, (lo, hi, ids) in agg.items()
    )
    got = Counter(oracle.norm(tuple(x)) for x in ingest.news_articles(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_and_hourly_curation(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    per_hour = defaultdict(set)
    for r, v in _landed_pages(d, "events"):
        ts = brute.utc(r["fetched_at"])
        body = v.get("body") if isinstance(v.get("body"), list) else None
        paging = brute.project(v.get("paging"), {"page": None, "max": None, "total": None})
        per_hour[(ts.date(), ts.hour)].add(json.dumps([brute.body_json(body), paging]))
    want = Counter()
    for (day, hr), pages in per_hour.items():
        for p in pages:
            bj, paging = json.loads(p)
            want[oracle.norm((bj, paging, ingest.BACKFILL_NOW, day, hr))] += 1
    got = Counter(oracle.norm(tuple(x)) for x in ingest.backfill_curated_events(spark, d).collect())
    assert got == want
    # The scheduled run for one hour gives exactly that hour of the rebuild.
    start = ingest.CURATE_NOW.replace(minute=0, second=0) - datetime.timedelta(hours=1)
    hour_rows = ingest.curate_events_hour(spark, d).collect()
    pages = per_hour.get((start.date(), start.hour), set())
    assert len(hour_rows) == len(pages)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compact_curated_events(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    first = {}
    for r in brute.table(d, "event_snapshots"):
        key = (r["dt"], r["hr"], brute.stored_body_json(r["body"]), json.dumps(r["paging"]))
        ts = brute.utc(r["processed_time"])
        first[key] = min(first.get(key, ts), ts)
    want = Counter(oracle.norm((bj, json.loads(pg), ts, day, hr)) for (day, hr, bj, pg), ts in first.items())
    got = Counter(oracle.norm(tuple(x)) for x in ingest.compact_curated_events(spark, d).collect())
    assert got == want


def test_approximate_counts_within_five_percent(spark, sf001):
    exact_digests = {
        r["day"]: r["n"]
        for r in brute.table(
            sf001, "topic_records",
            "SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT value) AS n FROM t "
            "WHERE topic = 'event-digests' GROUP BY 1",
        )
    }
    for r in notify.approx_distinct_digests_daily(spark, sf001).collect():
        assert abs(r["distinct_values"] - exact_digests[r["day"]]) <= 0.05 * exact_digests[r["day"]]
    exact_chats = {
        r["day"]: r["n"]
        for r in brute.table(
            sf001, "send_results",
            "SELECT CAST(attempted_at AS DATE) AS day, count(DISTINCT chat_id) AS n FROM t WHERE ok GROUP BY 1",
        )
    }
    got = notify.approx_distinct_chats_daily(spark, sf001).collect()
    assert {r["day"] for r in got} == set(exact_chats)
    for r in got:
        assert abs(r["reached"] - exact_chats[r["day"]]) <= 0.05 * exact_chats[r["day"]]


def _rank_ok(values, q, est):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == est]
    return any(abs(rk - target) <= 0.01 * n for rk in ranks)


def test_length_quantiles(spark, sf001):
    lengths = defaultdict(list)
    for r in brute.table(sf001, "topic_records"):
        text = brute.decode(r["value"])
        if text is not None:
            lengths[r["topic"]].append(len(html.escape(brute.display(r["topic"], text))))
    got = notify.message_length_quantiles(spark, sf001).collect()
    assert {r["topic"] for r in got} == set(lengths)
    for r in got:
        vals = lengths[r["topic"]]
        assert r["n"] == len(vals) and r["max_len"] == max(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col])


def test_latency_quantiles(spark, sf001):
    rows = brute.table(
        sf001, "send_results",
        "SELECT s.topic, (epoch_us(min(s.attempted_at)) - epoch_us(any_value(r.timestamp))) / 1e6 AS lat "
        "FROM t s JOIN read_parquet('" + os.path.join(sf001, "topic_records.parquet") + "') r "
        "USING (topic, \"partition\", \"offset\") WHERE s.ok GROUP BY s.topic, s.\"partition\", s.\"offset\", s.chat_id",
    )
    lat = defaultdict(list)
    for r in rows:
        lat[r["topic"]].append(r["lat"])
    got = notify.delivery_latency_quantiles(spark, sf001).collect()
    assert {r["topic"] for r in got} == set(lat)
    for r in got:
        vals = lat[r["topic"]]
        assert r["n"] == len(vals)
        assert abs(r["max_latency"] - max(vals)) < 1e-6
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert any(abs(r[col] - v) < 1e-6 for v in vals)


def test_store_compaction_in_place_and_rerun(spark, sf0001, scratch):
    from feedlake import schemas
    from feedlake.operators.curate import curated_events_view
    from feedlake.operators.digest import compact_pages
    from feedlake.sources import lake, tables

    store = os.path.join(scratch, "store")
    lake.append_hours(tables.event_snapshots(spark, sf0001), store)
    before = lake.read_store(spark, store, schemas.CURATED_EVENTS).count()
    lake.compact_store(spark, store, os.path.join(scratch, "stage1"), schemas.CURATED_EVENTS, compact_pages)
    after = _rows(curated_events_view(lake.read_store(spark, store, schemas.CURATED_EVENTS)))
    assert after == _rows(ingest.compact_curated_events(spark, sf0001))
    assert sum(after.values()) < before
    # Compacting again changes nothing.
    lake.compact_store(spark, store, os.path.join(scratch, "stage2"), schemas.CURATED_EVENTS, compact_pages)
    assert _rows(curated_events_view(lake.read_store(spark, store, schemas.CURATED_EVENTS))) == after


def test_raw_landing_round_trip(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from feedlake import schemas
    from feedlake.sources import lake

    raw = os.path.join(scratch, "raw")
    report = ingest.ingest(ingest.classified_responses(spark, sf0001), raw)
    landed = report.where("landed")
    events = landed.where(F.col("endpoint") == "events").select("fetched_at").collect()
    hour = events[0][0].replace(minute=0, second=0, microsecond=0)
    got = lake.scan_json_hour(spark, raw, "EventCalAPI", "events", hour, schemas.EVENT_PAGE)
    n_hour = sum(1 for r in events if r[0].replace(minute=0, second=0, microsecond=0) == hour)
    assert got.count() == n_hour
    missing = lake.scan_json_hour(spark, os.path.join(scratch, "nothing"), "EventCalAPI", "events", hour)
    assert missing.count() == 0


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_digest_latency_composes_items_and_topic(spark, data_root, folder):
    from feedlake.plans import digest

    d = os.path.join(data_root, folder)
    first_cur = {}
    for r in digest.event_items(spark, d).select("value", "processed_time").collect():
        first_cur[r[0]] = min(first_cur.get(r[0], r[1]), r[1])
    first_pub = {r[0]: r[1] for r in notify.digest_republish_counts(spark, d).select("value", "first_timestamp").collect()}
    want = Counter(
        oracle.norm((v, first_cur[v], first_pub[v], (first_pub[v] - first_cur[v]).total_seconds()))
        for v in set(first_cur) & set(first_pub)
    )
    assert want and _rows(digest.digest_latency(spark, d)) == want


def test_land_then_curate_hour_round_trip(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from feedlake.operators.curate import curated_events_view

    raw = os.path.join(scratch, "raw")
    report = ingest.ingest(ingest.classified_responses(spark, sf0001), raw)
    hours = (
        report.where(F.col("landed") & (F.col("endpoint") == "events"))
        .groupBy(F.date_trunc("hour", "fetched_at").alias("h"))
        .count()
        .orderBy(F.desc("count"), "h")
        .first()
    )
    now = hours["h"] + datetime.timedelta(hours=1, minutes=1)
    store = os.path.join(scratch, "store")
    from_raw = ingest.curate_landed_hour(spark, raw, store, "EventCalAPI", ("events",), now)
    got = _rows(curated_events_view(from_raw))
    from_table = ingest.curate_events(
        spark,
        ingest.classified_responses(spark, sf0001, ingest.resp.lookback_hour(now)),
        os.path.join(scratch, "store2"),
        now,
    )
    assert got and got == _rows(curated_events_view(from_table).where(F.col("hr") == hours["h"].hour))
    # Curating the hour again replaces it: no page twice.
    again = ingest.curate_landed_hour(spark, raw, store, "EventCalAPI", ("events",), now)
    assert _rows(curated_events_view(again)) == got
