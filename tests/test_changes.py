"""Changed events, missed items, changed formats and news messages against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict

import pytest

import brute
import oracle
from feedlake.functions.json_fields import json_fields
from feedlake.operators import changes as ops
from feedlake.plans import changes, digest, ingest

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _landed(folder):
    """(feed, response) of every landed response of a known request, with its value as ``json``."""
    feeds = {r["request_id"]: r["feed_id"] for r in brute.table(folder, "poll_requests", "SELECT request_id, feed_id FROM t")}
    found = []
    for r in brute.table(folder, "poll_responses"):
        if r["status"] == 200 and r["payload"] is not None and r["request_id"] in feeds:
            try:
                found.append((feeds[r["request_id"]], {**r, "at": brute.utc(r["fetched_at"]), "json": brute.strict_json(r["payload"])}))
            except ValueError:
                pass
    return found


def _pages(folder, kind):
    kinds = {r["feed_id"]: r["kind"] for r in brute.table(folder, "feed_catalog", "SELECT feed_id, kind FROM t")}
    pages = [r for feed, r in _landed(folder) if kinds.get(feed) == kind and isinstance(r["json"], dict)]
    return sorted(pages, key=lambda r: (r["at"], r["response_id"]))


@pytest.mark.parametrize("name", FOLDERS)
def test_event_history_equals_a_walk_through_the_pages(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pages = ingest.event_pages(ingest.classified_responses(spark, folder))
    listed = defaultdict(list)
    for r in sorted(ops.event_listings(pages).collect(), key=lambda r: (r.fetched_at, r.response_id, r.place)):
        listed[r.event_id].append((r.value, r.fetched_at))
    expected = Counter()
    for event, rows in listed.items():
        starts = [next(run) for _, run in itertools.groupby(rows, key=lambda r: r[0])]
        ends = [at for _, at in starts[1:]] + [None]
        for n, ((value, at), end) in enumerate(zip(starts, ends), 1):
            expected[event, n, value, at, end] += 1
    assert Counter(map(tuple, changes.event_history(spark, folder).collect())) == expected
    items = [e for p in _pages(folder, "events") for e in p["json"].get("body") or [] if e and e.get("id") is not None]
    assert sum(map(len, listed.values())) == len(items)


def test_an_event_that_returns_to_an_earlier_value_gets_a_new_version(spark):
    start = dt.datetime(2025, 3, 1)
    # Made-up listings: a, a, b, b over an hour's end, a; and another event that never changes.
    times = [0, 10, 50, 70, 200]
    rows = [(1, start + dt.timedelta(minutes=m), n, 0, v) for n, (m, v) in enumerate(zip(times, "aabba"))]
    rows += [(2, at, n, 1, "c") for _, at, n, _, _ in rows]
    listings = spark.createDataFrame(rows[::-1], "event_id long, fetched_at timestamp, response_id long, place int, value string")
    found = ops.event_versions(listings).orderBy("event_id", "version").collect()
    at = [start + dt.timedelta(minutes=m) for m in times]
    assert list(map(tuple, found)) == [(1, 1, "a", at[0], at[2]), (1, 2, "b", at[2], at[4]), (1, 3, "a", at[4], None), (2, 1, "c", at[0], None)]


@pytest.mark.parametrize("name", FOLDERS)
def test_feed_gaps_equal_a_walk_through_the_pages(spark, data_root, name):
    folder = os.path.join(data_root, name)
    expected = Counter()
    for kind, items in (("events", "body"), ("news", "articles")):
        pages = []
        for p in _pages(folder, kind):
            ids = {i["id"] for i in p["json"].get(items) or [] if i and i.get("id") is not None}
            pages += [(p, ids)] if ids else []
        for (a, before), (b, after) in itertools.pairwise(pages):
            if not before & after:
                expected[kind, a["response_id"], a["at"].isoformat(), b["response_id"], b["at"].isoformat()] += 1
    assert oracle.rows_of_spark(changes.feed_gaps(spark, folder)) == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_formats_equal_a_walk_through_the_payloads(spark, data_root, name):
    folder = os.path.join(data_root, name)

    def walk(value, path=()):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
        yield path, kind[type(value)]
        for key, inner in value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ():
            yield from walk(inner, (*path, key))

    seen = defaultdict(list)
    for feed, r in _landed(folder):
        for path, kind in set(walk(r["json"])):
            seen[feed, path, kind].append(r["at"].isoformat())
    expected = Counter({(*key, len(at), min(at), max(at)): 1 for key, at in seen.items()})
    assert oracle.rows_of_spark(changes.payload_schema_drift(spark, folder)) == expected


def test_fields_of_odd_texts():
    # Made-up texts: repeated keys, ways of writing numbers, half a surrogate pair, deep nesting.
    assert json_fields('{"a": {"x": 1}, "a": 2}') == [((), "object"), (("a",), "integer")]
    numbers = json_fields("[1, -0, 1.0, 1e2, " + "9" * 5000 + ", []]")
    assert numbers == [((), "array"), (("[]",), "array"), (("[]",), "decimal"), (("[]",), "integer")]
    assert json_fields('{"\\ud800": null, "": true, "A": "", "a": ""}') == [
        ((), "object"), (("",), "boolean"), (("?",), "null"), (("A",), "string"), (("a",), "string")
    ]
    assert json_fields("{}") == [((), "object")]
    assert max(len(path) for path, _ in json_fields("[" * 900 + "]" * 900)) == 899


@pytest.mark.parametrize("name", FOLDERS)
def test_news_messages_equal_plain_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    expected = set()
    for p in _pages(folder, "news"):
        for a in filter(None, p["json"].get("articles") or []):
            seconds, title, tag = a.get("published_on"), a.get("title"), (a.get("tags") or "").split("|")[0]
            time = None if seconds is None else (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).isoformat() + "Z"
            label = f"{title} ({tag})" if title is not None and tag else title
            message = {"timestamp": time} if time else {}
            message["summary"] = " — ".join(x for x in (time and time[:10], label) if x is not None)
            expected.add(json.dumps(message, ensure_ascii=False, separators=(",", ":")))
    found = [r.value for r in digest.news_digest(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_news_messages_of_odd_articles(spark):
    # Made-up articles.
    rows = [(0, "t", "|X"), (None, "t", "A|B"), (10**15, None, None), (-62135596800, "", ""), (0, "t", None)]
    pages = spark.createDataFrame([(rows,), (None,), ([None],)], "articles array<struct<published_on: long, title: string, tags: string>>")
    from feedlake.operators.digest import news_digest

    assert sorted(r.value for r in news_digest(pages).collect()) == [
        '{"summary":""}',
        '{"summary":"t (A)"}',
        '{"timestamp":"0001-01-01T00:00:00Z","summary":"0001-01-01 — "}',
        '{"timestamp":"1970-01-01T00:00:00Z","summary":"1970-01-01 — t"}',
    ]
