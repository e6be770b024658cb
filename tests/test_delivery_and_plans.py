"""Delivery through a stub sender, and the shape of the physical plans."""

from __future__ import annotations

from feedlake.operators.delivery import SKIPPED, deliver_outbox, per_message
from feedlake.plans import digest, ingest


def test_one_failure_never_stops_the_others(spark):
    # Made-up outbox rows and chat errors, for the test only.
    rows = [
        ("event-digests", 0, off, sub, "inline", f"<pre>m{off}</pre>", None)
        for off in (1, 2, 3)
        for sub in (11, 22, 33)
    ]
    outbox = spark.createDataFrame(
        rows, "topic string, partition int, offset long, subscriber_id long, mode string, body string, filename string"
    )

    def sender(row):
        if row["subscriber_id"] == 22:
            return False, "Forbidden: bot was blocked by the user"
        if row["subscriber_id"] == 33:
            raise TimeoutError("Request timeout")
        return True, None

    got = {
        (r["offset"], r["subscriber_id"]): (r["ok"], r["error"])
        for r in deliver_outbox(outbox, per_message(sender)).collect()
    }
    assert all(got[(o, 11)] == (True, None) for o in (1, 2, 3))
    assert got[(1, 22)] == (False, "Forbidden: bot was blocked by the user")
    assert got[(2, 22)] == (False, SKIPPED) and got[(3, 22)] == (False, SKIPPED)
    assert all(got[(o, 33)] == (False, "Request timeout") for o in (1, 2, 3))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_reads_three_leaves(spark, sf001):
    plan = _plan(digest.digest_messages(spark, sf001))
    assert "Python" not in plan
    assert "ReadSchema: struct<body:array<struct<coins:array<struct<symbol:string>>,date_event:string,title:struct<en:str" in plan
    assert "votes" not in plan and "categories" not in plan


def test_hourly_curation_pushes_the_hour_into_the_scan(spark, sf001):
    classified = ingest.classified_responses(
        spark, sf001, ingest.resp.lookback_hour(ingest.CURATE_NOW)
    )
    plan = _plan(classified)
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in plan


def test_api_fetch_with_a_stub_transport(spark):
    from feedlake.operators.fetch import api_fetch, split_fetch_errors

    # Made-up requests and a made-up transport, for the test only.
    reqs = spark.createDataFrame(
        [(i, "A", "x/y", f"https://example.invalid/{i}", {"page": "1"}) for i in range(40)],
        "request_id long, api string, endpoint string, url string, params map<string,string>",
    )

    def make_transport():
        def fetch(url, params, headers, timeout):
            i = int(url.rsplit("/", 1)[1])
            if i % 10 == 0:
                return 500, "server error"
            if i % 10 == 1:
                return 200, "<html>busy</html>"
            if i % 10 == 2:
                raise TimeoutError("read timed out")
            return 200, '{\n  "id": %d\n}' % i
        return fetch

    responses = api_fetch(reqs, make_transport).cache()
    ok, failed = split_fetch_errors(responses)
    assert ok.count() == 28 and failed.count() == 12
    assert {r["payload"] for r in ok.collect()} == {'{\n  "id": %d\n}' % i for i in range(40) if i % 10 > 2}
    kinds = {r["request_id"] % 10: (r["status"], r["error"] is not None) for r in failed.collect()}
    assert kinds[0] == (500, True) and kinds[1] == (200, True) and kinds[2] == (None, True)
    responses.unpersist()


def test_drop_fields_top_level_and_nested(spark):
    from feedlake.operators.curate import drop_fields

    df = spark.createDataFrame(
        [("poll-0", [(1, "item-1")])], "source string, body array<struct<id:long,source:string>>"
    )
    assert drop_fields(df, "source").columns == ["body"]
    nested = drop_fields(df, "body.source", "missing", "body.nothing")
    assert nested.schema["body"].dataType.elementType.names == ["id"]
    assert drop_fields(df.drop("source"), "source").columns == ["body"]


def test_fetch_and_land_round_trip(spark, scratch):
    import os

    from feedlake import schemas
    from feedlake.plans.ingest import fetch_and_land
    from feedlake.sources import lake

    # Made-up requests and transport, for the test only.
    reqs = spark.createDataFrame(
        [(i, "EventCalAPI", "events", f"https://example.invalid/{i}", {"max": "16"}) for i in range(12)],
        "request_id long, api string, endpoint string, url string, params map<string,string>",
    )

    def make_transport():
        def fetch(url, params, headers, timeout):
            i = int(url.rsplit("/", 1)[1])
            if i % 4 == 0:
                return 502, "bad gateway"
            return 200, '{"body": [{"id": %d, "title": {"en": "T%d"}}], "source": "edge-01"}' % (i, i)
        return fetch

    report = fetch_and_land(spark, reqs, make_transport, os.path.join(scratch, "lake"))
    rows = report.collect()
    assert len(rows) == 12 and sum(r["landed"] for r in rows) == 9
    landed = lake.scan_json_hour(spark, os.path.join(scratch, "lake", "raw"), "EventCalAPI", "events", None, schemas.EVENT_PAGE)
    assert sorted(r["body"][0]["id"] for r in landed.collect()) == [i for i in range(12) if i % 4]
