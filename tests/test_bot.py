"""The bot's jobs against a loop over single messages in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from feedlake.functions.text import is_start_command
from feedlake.operators import subscribers as subs
from feedlake.plans.digest import digest_unpublished
from feedlake.sources import tables

FATAL = ("bot was blocked", "chat not found")
START = dt.datetime(2025, 3, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Made-up tables in which commands, records and changes of chats often fall on one instant."""
    root = str(tmp_path_factory.mktemp("bot"))
    rng = random.Random(11)
    texts = ["plain", '{"a":1}', "é", None]
    records = [
        (topic, part, i, at(rng.randrange(25)), bytearray(b"\xff" if i % 9 == 4 else (rng.choice(texts) or "").encode()))
        for topic, part in (("event-digests", 0), ("post-stream", 0), ("post-stream", 1)) for i in range(12)
    ]
    errors = [None, "Forbidden: bot was blocked by the user", "Bad Request: chat not found", "timeout", "CHAT NOT FOUND"]
    states = [(i, rng.randrange(1, 9), at(rng.randrange(-2, 28)), rng.choice(errors)) for i in range(45)]
    updates = [(i, i % 11, i % 11, at(rng.randrange(-1, 28)), rng.choice(["/start", "/start", "hello"])) for i in range(90)]
    sends = [(i, "post-stream", i % 2, i % 7, 1, at(i), True, None) for i in range(14)]
    written = {
        "topic_records": (records, "topic string, partition int, offset long, timestamp timestamp, value binary"),
        "chat_states": (states + states[:5], "state_id long, chat_id long, since timestamp, error string"),
        "chat_updates": (updates + updates[:7], "update_id long, chat_id long, from_id long, sent_at timestamp, text string"),
        "subscriber_files": ([(1, "a", START, "[1, 2, 3, 99]")], "file_id long, path string, saved_at timestamp, content string"),
        "send_results": (sends, "attempt_id long, topic string, partition int, offset long, chat_id long, attempted_at timestamp, ok boolean, error string"),
    }
    for name, (rows, schema) in written.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def loop(spark, root, after=None, with_commands=True):
    """Stays and per-record counts of a bot that handles one message after the other."""
    records = [r for r in tables.topic_records(spark, root).collect() if after is None or r.offset > after.get((r.topic, r.partition), 10**9)]

    def readable(r):
        try:
            bytes(r.value).decode()
            return True
        except UnicodeDecodeError:
            return False

    updates = tables.chat_updates(spark, root)
    commands = updates.where(is_start_command(updates.text) & updates.from_id.isNotNull()).collect() if with_commands else []
    events = [((r.timestamp, 1, r.topic, r.partition, r.offset), r) for r in records if readable(r)]
    events += [((c.sent_at, 0, "", 0, c.update_id), c.from_id) for c in commands]
    changes = {}
    for c in tables.chat_states(spark, root).collect():
        changes.setdefault(c.chat_id, []).append((c.since, c.state_id, c.error))
    stored = subs.load_subscribers(tables.subscriber_files(spark, root)).collect()
    stays = {r.subscriber_id: [[None, 0, 0, None]] for r in stored}
    current, counts = set(stays), {}
    for (when, is_record, *_), event in sorted(events, key=lambda e: e[0]):
        if not is_record:
            if event not in current:
                current.add(event)
                stays.setdefault(event, []).append([when, 0, 0, None])
            continue
        reached, failed, lost = 0, 0, []
        for chat in current:
            answer = max((c for c in changes.get(chat, []) if c[0] <= when), key=lambda c: c[:2], default=(0, 0, None))[2]
            stays[chat][-1][1] += 1
            stays[chat][-1][2] += answer is None
            reached, failed = reached + (answer is None), failed + (answer is not None)
            if answer and any(f in answer for f in FATAL):
                stays[chat][-1][3] = when
                lost.append(chat)
        current -= set(lost)
        counts[event.topic, event.partition, event.offset] = (reached, failed, len(lost))
    return {(chat, i): tuple(s) for chat, all_ in stays.items() for i, s in enumerate(all_, 1)}, counts


@pytest.fixture(params=["crowded", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_the_first_records_of_a_topic_start_at_zero_and_later_ones_go_on(spark, scratch):
    from feedlake.sources.topics import topic_publish, topic_scan

    for _ in range(3):
        topic_publish(spark.range(50).repartition(7).selectExpr("cast(id AS string) AS value"), "t", scratch)
    found = topic_scan(spark, ["t"], scratch, streaming=False).collect()
    assert sorted(r.offset for r in found) == list(range(150))
    assert {r.partition for r in found} == {0}
