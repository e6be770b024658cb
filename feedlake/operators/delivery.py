"""Fan-out and delivery: outbox rows per (message, subscriber), delivery
attempts through an injectable sender, and delivery metrics.

Fan-out output is messages x subscribers by definition.  It is computed as an
equi-join on a replicated bucket key rather than a nested-loop product: each
message lands in one of ``B`` hash buckets and the narrow subscriber ids are
copied to all of them, so a message body is shuffled once, the product is spread
over ``B`` join partitions and no side has to be broadcast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.feeds import PERMANENT_FAILURE_MARKERS as PERMANENT_MARKERS
from feedlake.functions.text import is_permanent_failure
from feedlake.session import shuffle_partitions


# Messages of one bucket at most, so that tasks grow in number and not in size.
MESSAGES_PER_BUCKET = 10_000
# Order in which records are sent.
SEND_ORDER = ("timestamp", "topic", "partition", "offset")


def _spread(df: DataFrame, messages: int, buckets: int | None) -> tuple[int, int]:
    """Buckets for the messages, and parts for the subscribers when messages are few."""
    wanted = buckets or max(shuffle_partitions(df.sparkSession), -(-messages // MESSAGES_PER_BUCKET))
    spread = max(1, min(wanted, messages))
    return spread, -(-wanted // spread)


def _copies(n: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _hashed(columns: list[str], n: int):
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def fanout(
    messages: DataFrame, subs: DataFrame, buckets: int | None = None, on: tuple[str, ...] = ()
) -> DataFrame:
    """Every message to every subscriber, with no per-user filter.

    ``messages`` are formatted before the fan-out, so escaping runs once per
    message, not once per delivery.  ``on`` names extra columns both sides
    must share (e.g. the micro-batch a message and a subscriber set belong to).
    """
    b, parts = _spread(messages, messages.count(), buckets)
    m = messages.withColumn("bucket", _hashed(messages.columns, b)).withColumn("part", _copies(parts))
    s = subs.select(*on, "subscriber_id", _hashed(["subscriber_id"], parts).alias("part")).withColumn(
        "bucket", _copies(b)
    )
    return m.join(s, [*on, "bucket", "part"]).drop("bucket", "part")


def fanout_as_of(
    messages: DataFrame, intervals: DataFrame, ts: str = "timestamp", salts: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each message to the subscribers whose active interval covers its time
    (``valid_from <= ts < valid_to``, a null end being open).

    The range condition is evaluated inside an equi-join on (day, salt): a
    message is under its own day and one salt, an interval under every salt of
    each day it overlaps within the messages' days, so a busy day is split
    across ``salts`` partitions and message bodies are shuffled once.  ``keep``
    names columns of the intervals to return as well.
    """
    # The messages' first and last day and their number: scalars, used as literals.
    lo_day, hi_day, count = messages.agg(F.min(F.to_date(ts)), F.max(F.to_date(ts)), F.count(F.lit(1))).first()
    if lo_day is None:
        lo_day = hi_day = _dt.date(1970, 1, 1)
    s = salts or -(-_spread(messages, count, None)[0] // ((hi_day - lo_day).days + 1))
    lo, hi = F.lit(lo_day), F.lit(hi_day)
    first = F.greatest(F.to_date("valid_from"), lo)
    last = F.least(F.coalesce(F.to_date("valid_to"), hi), hi)
    iv = intervals.where(first <= last).select(
        "subscriber_id", "valid_from", "valid_to", *keep, F.explode(F.sequence(first, last)).alias("day")
    ).withColumn("salt", _copies(s))
    m = messages.withColumn("day", F.to_date(ts)).withColumn("salt", _hashed(messages.columns, s))
    joined = m.join(iv, ["day", "salt"])
    covered = (F.col("valid_from") <= F.col(ts)) & (
        F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to"))
    )
    return joined.where(covered).drop("day", "salt", "valid_from", "valid_to")


# A sender gets one subscriber's outbox rows in message order (a pandas
# DataFrame) and returns a DataFrame with one row per input row: ``ok`` and
# ``error``.  It must stop sending to the subscriber after a permanent
# failure; rows after the first permanent failure are reported as skipped
# whatever it returns for them.
Sender = Callable[[pd.DataFrame], pd.DataFrame]

SKIPPED = "skipped: subscriber removed after a permanent failure"


def attempt(sender: Sender, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Send one subscriber's rows: ``ok`` and ``error`` of each, and whether the subscriber is lost."""
    try:
        res = sender(rows)
    except Exception as exc:  # one recipient's failure stops no other
        res = pd.DataFrame({"ok": False, "error": str(exc)}, index=range(len(rows)))
    ok = res["ok"].fillna(False).astype(bool).to_numpy(copy=True)
    errors = res["error"].to_numpy(dtype=object, copy=True)
    errors[ok] = None
    # Errors are few texts, however many deliveries fail.
    fatal = {e for e in set(errors[~ok]) if any(marker in str(e) for marker in PERMANENT_MARKERS)}
    if not fatal:
        return ok, errors, False
    cut = next(i for i, e in enumerate(errors) if e in fatal) + 1
    ok[cut:], errors[cut:] = False, SKIPPED
    return ok, errors, True


def per_message(send_one: Callable[[dict], tuple[bool, str | None]]) -> Sender:
    """Adapt a function making one delivery (row dict -> (ok, error), raising on
    failure) into a sender that stops at a subscriber's first permanent failure."""

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        oks, errors = [], []
        stopped = False
        for row in rows.to_dict("records"):
            if stopped:
                oks.append(False)
                errors.append(SKIPPED)
                continue
            try:
                ok, error = send_one(row)
            except Exception as exc:
                ok, error = False, str(exc)
            oks.append(bool(ok))
            errors.append(None if ok else error)
            if not ok and error and any(m in error for m in PERMANENT_MARKERS):
                stopped = True
        return pd.DataFrame({"ok": oks, "error": errors})

    return send


def lost_for_good(results: DataFrame) -> DataFrame:
    """The subscribers with a permanent failure among the delivery ``results``."""
    return results.where(~F.col("ok") & is_permanent_failure(F.col("error"))).select("subscriber_id").distinct()


def survivors(subscribers: DataFrame, results: DataFrame) -> DataFrame:
    """The subscribers without a permanent failure among the delivery ``results``."""
    return subscribers.select("subscriber_id").join(lost_for_good(results), "subscriber_id", "left_anti")


# Message columns that a sender gets unless it asks for fewer.
CONTENT = ("mode", "body", "filename")


def deliver_outbox(
    outbox: DataFrame,
    sender: Sender,
    extra_cols: tuple[str, ...] = (),
    content_cols: tuple[str, ...] = CONTENT,
) -> DataFrame:
    """Attempt every outbox row through ``sender`` and report each outcome.

    Rows are hash-partitioned by subscriber and ordered by message, so each
    subscriber's deliveries go out in order from one task, one run of rows
    per call.  One failing recipient never stops the others.  After a
    permanent failure the remaining messages to that subscriber (also in later
    batches of the task) are not sent and are reported as skipped.  Delivery
    is at-least-once: a retried task may resend, with
    ``(topic, partition, offset, subscriber_id)`` as the idempotency key.
    ``content_cols`` are the message columns the sender needs; only those and
    ``extra_cols`` travel with the coordinates through the shuffle.
    """
    cols = ["topic", "partition", "offset", "subscriber_id", *content_cols, *extra_cols]
    ordered = outbox.select(*cols).repartition("subscriber_id").sortWithinPartitions(
        "subscriber_id", "topic", "partition", "offset"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gone: set = set()
        for batch in batches:
            if batch.empty:
                continue
            ok = pd.Series(False, index=batch.index)
            err = pd.Series(SKIPPED, index=batch.index, dtype=object)
            for sub, rows in batch.groupby("subscriber_id", sort=False):
                if sub in gone:
                    continue
                r_ok, r_err, lost = attempt(sender, rows.reset_index(drop=True))
                if lost:
                    gone.add(sub)
                ok.loc[rows.index] = r_ok
                err.loc[rows.index] = r_err
            yield pd.DataFrame(
                {
                    "topic": batch["topic"],
                    "partition": batch["partition"],
                    "offset": batch["offset"],
                    "subscriber_id": batch["subscriber_id"],
                    "ok": ok,
                    "error": err.where(~ok, None),
                }
            )

    return ordered.mapInPandas(run, schemas.DELIVERY_RESULT)


def pending_redeliveries(results: DataFrame) -> DataFrame:
    """Deliveries that never succeeded and failed only transiently, with their
    attempt count and latest attempt.  Rows must be one per attempt_id."""
    key = ["topic", "partition", "offset", "chat_id"]
    perm = is_permanent_failure(F.col("error")) & ~F.col("ok")
    agg = results.groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.max(perm.cast("int")).alias("any_perm"),
        F.max(F.struct("attempted_at", "attempt_id", "error")).alias("last"),
    )
    return agg.where((F.col("any_ok") == 0) & (F.col("any_perm") == 0)).select(
        *key,
        "attempts",
        F.col("last.attempted_at").alias("last_attempt_at"),
        F.col("last.error").alias("last_error"),
    )


def delivery_summary_per_record(results: DataFrame) -> DataFrame:
    """Per topic record: attempts, chats tried, chats reached, chats lost for good.
    Rows must be one per attempt_id."""
    perm = F.coalesce(~F.col("ok") & is_permanent_failure(F.col("error")), F.lit(False))
    record = ["topic", "partition", "offset"]
    # One row per record and chat first, so that chats are counted without copying rows.
    per_chat = results.groupBy(*record, "chat_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("ok").cast("long")).alias("ok"),
        F.max(perm.cast("long")).alias("permanent"),
        F.min("attempted_at").alias("first"),
        F.max("attempted_at").alias("last"),
    )
    return per_chat.groupBy(*record).agg(
        F.sum("attempts").alias("attempts"),
        F.count("chat_id").alias("chats"),
        F.sum("ok").alias("chats_ok"),
        F.sum("permanent").alias("chats_permanent"),
        F.min("first").alias("first_attempt_at"),
        F.max("last").alias("last_attempt_at"),
    )


def chat_delivery_health(results: DataFrame) -> DataFrame:
    """Per chat: attempts, successes, failures, permanent failures and when the
    chat first failed permanently.  Rows must be one per attempt_id; the hot
    group chat is combined map-side by the partial aggregate."""
    perm = ~F.col("ok") & is_permanent_failure(F.col("error"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return results.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        n(F.col("ok")).alias("ok_count"),
        n(~F.col("ok")).alias("failed_count"),
        n(perm).alias("permanent_count"),
        F.min(F.when(perm, F.col("attempted_at"))).alias("first_permanent_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    )


def approx_distinct_chats_daily(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct chats reached successfully per UTC day (HyperLogLog++)."""
    return (
        results.where(F.col("ok"))
        .groupBy(F.to_date("attempted_at").alias("day"))
        .agg(F.approx_count_distinct("chat_id", rsd).cast("double").alias("reached"))
    )


def delivery_latency_quantiles(results: DataFrame, records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: exact count and maximum and approximate p50/p90/p99 of the
    seconds from a record's topic time to its first successful send to a chat."""
    key = ["topic", "partition", "offset"]
    first_ok = (
        results.where(F.col("ok"))
        .groupBy(*key, "chat_id")
        .agg(F.min("attempted_at").alias("first_ok"))
    )
    rec = records.select(*key, "timestamp").dropDuplicates(key)
    pairs = first_ok.join(rec, key)
    lat = pairs.select(
        "topic",
        ((F.unix_micros("first_ok") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("latency"),
    )
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    agg = lat.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("latency").alias("max_latency")
    )
    return agg.select(
        "topic",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        F.col("max_latency").cast("double").alias("max_latency"),
    )


def repeated_deliveries(results: DataFrame, records: DataFrame) -> DataFrame:
    """Per chat: messages delivered, how many differ, and how many it had before.

    Values are compared by their SHA-256, so no message text is shuffled per
    delivery; counting per (chat, value) first spreads a busy chat."""
    key = ["topic", "partition", "offset"]
    sent = results.where(F.col("ok")).select(*key, "chat_id").distinct()
    values = records.select(*key, F.sha2("value", 256).alias("value")).distinct()
    per_value = sent.join(values, key).groupBy("chat_id", "value").agg(F.count(F.lit(1)).alias("n"))
    per_chat = per_value.groupBy("chat_id").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_messages")
    )
    return per_chat.withColumn("repeats", F.col("deliveries") - F.col("distinct_messages"))
