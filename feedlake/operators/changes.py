"""What changes in the feeds over time: events, gaps between pages, and formats.

No group is put in order as a whole.  A popular event is compared within hours first,
and pages are numbered and joined with their successors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json_fields import with_json_fields
from feedlake.operators.digest import project_event_fields, render_digest
from feedlake.operators.timeline import numbered

_LISTED = ("fetched_at", "response_id", "place")


def event_listings(pages: DataFrame) -> DataFrame:
    """event_id, fetched_at, response_id, place, value: the message of every event listed in the pages."""
    events = pages.select("fetched_at", "response_id", F.posexplode("body").alias("place", "event"))
    known = events.where("event.id is not null").withColumn("event_id", F.col("event.id"))
    keep = ("event_id", *_LISTED)
    return render_digest(project_event_fields(known, keep), keep).select(*keep, "value")


def _changed(listings: DataFrame, *within: str) -> DataFrame:
    """The listings whose value differs from the one before, in groups by ``within``."""
    before = F.lag("value").over(Window.partitionBy(*within).orderBy(*_LISTED))
    return listings.withColumn("before", before).where("before is null or before != value").drop("before")


def event_versions(listings: DataFrame) -> DataFrame:
    """The versions of every event: runs of successive listings with one value.

    Most listings repeat the one before.  They are dropped within each hour, so what
    is put in order per event is its changes and one row per hour.
    """
    hourly = _changed(listings.withColumn("hour", F.date_trunc("hour", "fetched_at")), "event_id", "hour")
    in_order = Window.partitionBy("event_id").orderBy(*_LISTED)
    return _changed(hourly, "event_id").select(
        "event_id",
        F.row_number().over(in_order).alias("version"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
    )


def page_items(pages: DataFrame, items: str) -> DataFrame:
    """response_id, fetched_at, ids: the distinct ids on each page; pages without any are left out."""
    ids = F.array_distinct(F.array_compact(F.col(items).getField("id")))
    return pages.select("response_id", "fetched_at", ids.alias("ids")).where(F.size("ids") > 0)


def page_gaps(pages: DataFrame) -> DataFrame:
    """Successive pages of one feed without a common item (see :func:`page_items`).

    ``pages`` should be stored: they are read several times.
    """
    placed = numbered(pages.withColumnRenamed("fetched_at", "timestamp"), ("timestamp", "response_id"))

    def side(name: str, position):
        return placed.select(
            position.alias("position"), F.col("response_id").alias(f"{name}_response_id"),
            F.col("timestamp").alias(f"{name}_at"), F.col("ids").alias(f"{name}_ids"),
        )

    pairs = side("before", F.col("position") + 1).join(side("after", F.col("position")), "position")
    return pairs.where(~F.arrays_overlap("before_ids", "after_ids")).drop("position", "before_ids", "after_ids")


def format_history(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Every field and type that the landed payloads of a feed held, how often, and from when to when.

    Payloads stay where they are read.  Most of a feed's responses hold the same fields,
    so they are counted per set of fields before the sets are taken apart.
    """
    fields = with_json_fields(landed.select("request_id", "fetched_at", "payload"), "payload")
    seen = [F.min("first").alias("first"), F.max("last").alias("last")]
    per_set = fields.join(requests.select("request_id", "feed_id"), "request_id").groupBy("feed_id", "fields").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    per_field = per_set.select("feed_id", F.explode("fields").alias("field"), "n", "first", "last")
    return per_field.groupBy("feed_id", "field").agg(F.sum("n").alias("responses"), *seen).select(
        "feed_id", "field.path", "field.type", "responses",
        F.col("first").alias("first_fetched_at"), F.col("last").alias("last_fetched_at"),
    )
