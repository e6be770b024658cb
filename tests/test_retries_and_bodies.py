"""Failed fetches, their retries and bodies that are not JSON, against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlake.functions.ids import document_ids
from feedlake.functions.json import is_json_value
from feedlake.operators.coverage import article_symbols
from feedlake.operators.fetch import api_fetch, due_retries, retry_table, split_fetch_errors
from feedlake.plans import ingest
from feedlake.sources import tables


def is_json(text):
    def reject(_):
        raise ValueError

    try:
        json.loads(text, parse_constant=reject)
    except (ValueError, TypeError):
        return False
    return True


def attempts(spark, folder):
    known = {r.request_id for r in tables.poll_requests(spark, folder).collect()}
    found = {}
    for r in tables.poll_responses(spark, folder).collect():
        if r.request_id in known:
            landed = r.status == 200 and is_json(r.payload)
            reason = "ok" if landed else "transport" if r.status is None else "http" if r.status != 200 else "not_json"
            found.setdefault(r.request_id, []).append((r.fetched_at, r.response_id, reason, r.payload))
    return {k: sorted(v, key=lambda a: a[:2]) for k, v in found.items()}


def test_retries_equal_a_loop_over_requests(spark, sf001):
    expected = {}
    for request, tries in attempts(spark, sf001).items():
        first, second = tries[0], tries[1] if len(tries) > 1 else None
        if first[2] != "ok":
            state = "unanswered" if second is None else "recovered" if second[2] == "ok" else "failed"
            expected[request] = (first[2], first[0] + dt.timedelta(minutes=5), second and second[1], state)
    found = ingest.retry_failed_fetches(spark, sf001).collect()
    assert {r.request_id: tuple(r)[1:] for r in found} == expected
    assert {"recovered", "unanswered"} <= {e[3] for e in expected.values()}


def test_quarantined_bodies_are_kept_as_fetched(spark, sf001):
    expected = {a[1]: a[3] for tries in attempts(spark, sf001).values() for a in tries if a[2] == "not_json" and a[3] is not None}
    found = ingest.quarantined_bodies(spark, sf001).collect()
    assert {r.response_id: r.payload for r in found} == expected
    assert len(found) == len(expected) > 0


def test_a_timed_out_fetch_is_due_later_and_others_do_not_wait(spark):
    requests = spark.createDataFrame(
        [(i, "a", "e", f"https://api.example.com/{i}", {}) for i in range(4)],
        "request_id long, api string, endpoint string, url string, params map<string,string>",
    )

    def transport():
        # Made-up answers.
        def get(url, params, headers, timeout):
            if url.endswith("/0"):
                raise TimeoutError("timed out")
            return 200, {"1": '{"a": 1.50, "b":\n 2}', "2": '{"a": NaN}', "3": "9" * 6000}[url[-1]]

        return get

    found = api_fetch(requests, transport).persist()
    ok, failed = split_fetch_errors(found)
    assert {r.request_id: r.payload for r in ok.collect()} == {1: '{"a": 1.50, "b":\n 2}', 3: "9" * 6000}
    retries = retry_table(failed, requests).persist()
    now = dt.datetime.now(dt.UTC)
    due, waiting = due_retries(retries, now)
    assert (due.count(), waiting.count()) == (0, 2)
    due, waiting = due_retries(retries, now + dt.timedelta(minutes=6))
    assert waiting.count() == 0
    assert sorted(r.request_id for r in api_fetch(due, transport).collect()) == [0, 2]


@pytest.mark.parametrize("size", [1_200, 100_000])
def test_long_numbers_and_strings_are_json(spark, size):
    # Made-up subscriber documents.
    texts = ["9" * size, f'"{"x" * 21_000_000}"', f'[1, "7", {"9" * size}, 5]', "[1, 2] x"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = table.select("n", is_json_value(table.text).alias("ok"), document_ids(table.text).alias("ids")).orderBy("n").collect()
    assert [r.ok for r in found] == [True, True, True, False]
    assert [r.ids for r in found] == [[], [], [1, 7, 5], []]


def test_articles_with_impossible_times_give_nothing(spark):
    rows = [((1, 1_741_600_000_000_000, "BTC|ETH"),), ((2, 1_741_600_000, "BTC|ETH"),), ((3, None, "BTC"),)]
    articles = spark.createDataFrame(rows, "article struct<id: long, published_on: long, tags: string>")
    assert {(r.article_id, r.symbol) for r in article_symbols(articles).collect()} == {(2, "BTC"), (2, "ETH")}
