"""Subscriber upkeep as tables: stored ids, start commands, evictions,
a change log, active intervals and snapshots.

The bot keeps a mutable set; here the set is derived from a change log, so
any instant can be replayed.  Interval building is skew-aware: a group chat can
hold a large share of all delivery failures, so per-subscriber ordering is done
per (subscriber, hour) first and only small per-hour summaries are ordered per
subscriber.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.feeds import SUBSCRIBED_REPLY
from feedlake.functions.ids import document_ids
from feedlake.functions.text import is_permanent_failure, is_start_command
from feedlake.session import checkpoint_root


def subscriber_ids_by_file(files: DataFrame) -> DataFrame:
    """One row per distinct (file_id, subscriber_id), with the file's saved_at."""
    ids = files.select("file_id", "saved_at", F.explode(document_ids(F.col("content"))).alias("subscriber_id"))
    return ids.dropDuplicates(["file_id", "subscriber_id"]).select("file_id", "subscriber_id", "saved_at")


def load_subscribers(files: DataFrame) -> DataFrame:
    """The set of stored subscriber ids over all files; malformed files give none."""
    ids = files.select(F.explode(document_ids(F.col("content"))).alias("subscriber_id"))
    return ids.distinct()


def start_commands(updates: DataFrame) -> DataFrame:
    """Subscribe commands with their sender; every command is kept (each is
    acknowledged), repeats by one user included."""
    return updates.where(is_start_command(F.col("text")) & F.col("from_id").isNotNull()).select(
        "update_id", "chat_id", F.col("from_id").alias("subscriber_id"), "sent_at"
    )


def start_replies(starts: DataFrame) -> DataFrame:
    """The reply that acknowledges each start command, repeats included."""
    return starts.select("update_id", "chat_id", F.lit(SUBSCRIBED_REPLY).alias("body"))


def register_subscribers(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """Stored ids plus every start command's sender; ``registered_at`` is the
    earliest start of an id that was not stored, else null."""
    first = starts.groupBy("subscriber_id").agg(F.min("sent_at").alias("first_start"))
    marked = stored.select("subscriber_id", F.lit(True).alias("stored"))
    joined = marked.join(first, "subscriber_id", "full_outer")
    return joined.select(
        "subscriber_id",
        F.when(F.col("stored").isNull(), F.col("first_start")).alias("registered_at"),
    )


def subscribers_union(subs: DataFrame, added: DataFrame) -> DataFrame:
    """Add ids to a set, idempotently (adding an id twice changes nothing)."""
    return subs.select("subscriber_id").unionByName(added.select("subscriber_id")).distinct()


def new_subscribers(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """Senders of a start command who are not stored yet, with their first start
    and number of start commands."""
    agg = starts.groupBy("subscriber_id").agg(
        F.min("sent_at").alias("first_start_at"), F.count_distinct("update_id").alias("starts")
    )
    return agg.join(stored.select("subscriber_id"), "subscriber_id", "left_anti")


def failure_classes(results: DataFrame) -> DataFrame:
    """Each failed attempt, marked permanent (blocked bot, unknown chat) or not."""
    return results.where(~F.col("ok")).select(
        "attempt_id",
        "chat_id",
        "attempted_at",
        "error",
        is_permanent_failure(F.col("error")).alias("permanent"),
    )


def permanent_chats(results: DataFrame) -> DataFrame:
    """Chats with at least one permanent failure (map-side distinct first)."""
    return (
        results.where(~F.col("ok") & is_permanent_failure(F.col("error")))
        .select(F.col("chat_id").alias("subscriber_id"))
        .distinct()
    )


def evict_subscribers(subs: DataFrame, results: DataFrame) -> DataFrame:
    """Subscribers without a permanent failure; transient failures never evict."""
    return subs.select("subscriber_id").join(permanent_chats(results), "subscriber_id", "left_anti")


def subscriber_changes(by_file: DataFrame, starts: DataFrame, failures: DataFrame) -> DataFrame:
    """The change log: stored files and start commands subscribe, permanent
    failures unsubscribe."""
    files = by_file.select(
        F.lit("file").alias("origin"),
        "subscriber_id",
        F.col("saved_at").alias("ts"),
        F.col("file_id").alias("seq"),
        F.lit(True).alias("active"),
    )
    cmds = starts.select(
        F.lit("start").alias("origin"),
        "subscriber_id",
        F.col("sent_at").alias("ts"),
        F.col("update_id").alias("seq"),
        F.lit(True).alias("active"),
    )
    fails = failures.where(F.col("permanent")).select(
        F.lit("failure").alias("origin"),
        F.col("chat_id").alias("subscriber_id"),
        F.col("attempted_at").alias("ts"),
        F.col("attempt_id").alias("seq"),
        F.lit(False).alias("active"),
    )
    return files.unionByName(cmds).unionByName(fails)


def subscriber_intervals(changes: DataFrame) -> DataFrame:
    """Non-overlapping active intervals per subscriber from a change log.

    Changes are ordered by ts, then seq, then inactive before active.  Starting
    inactive, an active change while inactive opens an interval and an
    inactive change while active closes it.  Since every change sets the state
    to its own flag, a change is a transition exactly when its flag differs
    from the previous change's.

    Skew: the previous change is found within (subscriber, hour) by a window;
    the state carried into each hour comes from a per-(subscriber, hour)
    summary, which has at most one row per hour and subscriber however many
    changes a hot subscriber has.
    """
    order = (F.col("ts"), F.col("seq"), F.col("active"))
    c = changes.select("subscriber_id", "ts", "seq", "active").withColumn(
        "bucket", F.date_trunc("hour", "ts")
    )
    # The change log feeds two branches below; write it once to the shared
    # checkpoint folder so its sources are read once and its lineage is cut.
    checkpoint_root(changes.sparkSession)
    c = c.checkpoint()
    summary = c.groupBy("subscriber_id", "bucket").agg(
        F.max(F.struct(*order)).getField("active").alias("last_active")
    )
    carry = summary.select(
        "subscriber_id",
        "bucket",
        F.lag("last_active")
        .over(Window.partitionBy("subscriber_id").orderBy("bucket"))
        .alias("carry_in"),
    )
    w = Window.partitionBy("subscriber_id", "bucket").orderBy(*order)
    with_prev = c.withColumn("prev_in_bucket", F.lag("active").over(w)).join(
        carry, ["subscriber_id", "bucket"]
    )
    prev = F.coalesce(F.col("prev_in_bucket"), F.col("carry_in"), F.lit(False))
    transitions = with_prev.where(F.col("active") != prev).select("subscriber_id", "ts", "seq", "active")
    nxt = Window.partitionBy("subscriber_id").orderBy(*order)
    paired = transitions.withColumn("valid_to", F.lead("ts").over(nxt))
    return paired.where(F.col("active")).select(
        "subscriber_id", F.col("ts").alias("valid_from"), "valid_to"
    )


def subscriber_set_as_of(intervals: DataFrame, t: _dt.datetime) -> DataFrame:
    """Subscribers with an interval covering instant ``t`` (UTC)."""
    at = F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    covering = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return intervals.where(covering).select("subscriber_id").distinct()


def _counting_day(ts):
    """The day whose end-of-day instant (next midnight) is the first one at or
    after ``ts``: the day itself, or the day before when ``ts`` is a midnight."""
    d = F.to_date(ts)
    return F.when(ts == F.to_timestamp(d), F.date_sub(d, 1)).otherwise(d)


def subscriber_churn_daily(intervals: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last day touched by an interval:
    intervals opened, intervals closed, and subscribers active at day end.

    The active count is a running sum of +1/-1 day deltas: an interval counts
    at the end of day d when valid_from <= end(d) < valid_to, i.e. for the
    days from ``_counting_day(valid_from)`` up to, not including,
    ``_counting_day(valid_to)``.  Deltas are aggregated per day first; only
    the per-day table (one row per calendar day) is ordered for the sum.
    """
    vf, vt = F.col("valid_from"), F.col("valid_to")

    def mark(day, o, c, d):
        return F.struct(day.alias("day"), F.lit(o).alias("o"), F.lit(c).alias("c"), F.lit(d).alias("d"))

    # One pass over the intervals: each gives up to four day marks.
    marks = intervals.select(
        F.explode(
            F.array(
                mark(F.to_date(vf), 1, 0, 0),
                mark(F.to_date(vt), 0, 1, 0),
                mark(_counting_day(vf), 0, 0, 1),
                mark(_counting_day(vt), 0, 0, -1),
            )
        ).alias("m")
    ).select("m.*").where(F.col("day").isNotNull())
    per_day = marks.groupBy("day").agg(
        F.sum("o").cast("long").alias("opened"),
        F.sum("c").cast("long").alias("closed"),
        F.sum("d").cast("long").alias("delta"),
    )
    # One row per day: written once to the shared checkpoint folder, so the
    # bounds below and the final table do not compute the intervals twice.
    checkpoint_root(intervals.sparkSession)
    per_day = per_day.checkpoint()
    touched = (F.col("opened") > 0) | (F.col("closed") > 0)
    bounds = per_day.agg(
        F.min(F.when(touched, F.col("day"))).alias("lo"),
        F.max(F.when(touched, F.col("day"))).alias("hi"),
        F.min("day").alias("first_mark"),
    )
    # Three scalars, used as literals: first and last touched day, first mark.
    lo, hi, first_mark = bounds.first()
    if lo is None:
        return per_day.select("day", "opened", "closed", F.lit(0).cast("long").alias("active_end")).limit(0)
    days = intervals.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(min(lo, first_mark)), F.lit(hi))).alias("day"), F.lit(lo).alias("lo")
    )
    # One row per calendar day in range: ordering it in one task is bounded by
    # the time span, not by the number of subscribers.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(per_day, "day", "left").select(
        "day",
        "lo",
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        F.sum(F.coalesce("delta", F.lit(0))).over(run).cast("long").alias("active_end"),
    )
    # Days before the first touched day only carry deltas into the running sum.
    return filled.where(F.col("day") >= F.col("lo")).drop("lo")


def rank_ascending(ids: DataFrame, col: str = "subscriber_id", buckets: int = 64) -> DataFrame:
    """Add ``position``: the 1-based rank of each (distinct) ``col`` value.

    Distributed: approximate quantiles split the ids into ranges, ranges are
    counted, the counts' running offsets (one row per range) are joined back,
    and ids are numbered within their range.  No single task sees all ids.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # The ids are used by two jobs (bounds, then numbering); write them once.
    checkpoint_root(ids.sparkSession)
    ids = ids.select(col).checkpoint()
    # A bounded summary (buckets - 1 values) is brought to the driver and used
    # as a literal; the ids themselves never leave the executors.
    cut = ids.agg(F.percentile_approx(col, probs, 10000).alias("b")).first()["b"] or []
    bounds = F.array(*[F.lit(x).cast("long") for x in sorted(set(cut))]) if cut else F.array().cast("array<bigint>")
    bucketed = ids.withColumn("range_id", F.size(F.filter(bounds, lambda x: x < F.col(col))))
    counts = bucketed.groupBy("range_id").agg(F.count(F.lit(1)).alias("n"))
    # At most ``buckets`` rows: ordering them in one task and broadcasting the
    # result is bounded by the parameter, not by the data.
    offsets = counts.select(
        "range_id",
        (F.sum("n").over(Window.orderBy("range_id")) - F.col("n")).alias("offset"),
    )
    within = Window.partitionBy("range_id").orderBy(col)
    return bucketed.join(F.broadcast(offsets), "range_id").select(
        col, (F.col("offset") + F.row_number().over(within)).cast("long").alias("position")
    )
