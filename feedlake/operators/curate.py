"""Curation: parsed pages of one or every fetch hour into the curated stores.

Deduplication compares whole pages (nested fields, nulls and array order
exactly) within one fetch hour; rows of different hours are never merged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import json_text


def drop_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Drop top-level columns (``"source"``) or fields of the elements of an
    array of structs (``"body.source"``); paths that are absent are ignored."""
    top = [p for p in paths if "." not in p and p in df.columns]
    out = df.drop(*top)
    for path in paths:
        if "." not in path:
            continue
        col, field = path.split(".", 1)
        if col not in out.columns:
            continue
        elem = out.schema[col].dataType
        if not hasattr(elem, "elementType") or field not in getattr(elem.elementType, "names", []):
            continue
        out = out.withColumn(col, F.transform(col, lambda e: e.dropFields(field)))
    return out


def stamp_processed_time(df: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """One run-wide ``processed_time``: the given ``now`` or the query's start time."""
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("processed_time", ts)


def with_fetch_hour(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    return df.withColumn("dt", F.to_date(ts)).withColumn("hr", F.hour(ts))


def dedup_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove rows equal in ``cols`` (nested ones included).  Partial
    aggregation combines copies before the shuffle on the page content."""
    return df.dropDuplicates(cols)


def curate_event_pages(pages: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Parsed event pages (with ``fetched_at``) to curated rows, per fetch hour:
    drop the serving node, keep one row per distinct (body, paging), stamp."""
    hourly = with_fetch_hour(drop_fields(pages, "source"))
    distinct = dedup_rows(hourly.select("dt", "hr", "body", "paging"), ["dt", "hr", "body", "paging"])
    return stamp_processed_time(distinct, now).select("body", "paging", "processed_time", "dt", "hr")


def curate_news_pages(pages: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Parsed news pages to curated rows, per fetch hour; nothing is dropped."""
    hourly = with_fetch_hour(pages)
    cols = ["dt", "hr", "source", "count", "articles"]
    distinct = dedup_rows(hourly.select(*cols), cols)
    return stamp_processed_time(distinct, now).select(
        "source", "count", "articles", "processed_time", "dt", "hr"
    )


def curated_events_view(curated: DataFrame) -> DataFrame:
    """Curated event rows with the body as canonical JSON text."""
    return curated.select(
        json_text(F.col("body")).alias("body_json"), "paging", "processed_time", "dt", "hr"
    )


def page_differences(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Pages, as distinct (dt, hr, body, paging), that are only in one of two tables.

    ``state`` is 'not_stored' for those of ``landed`` and 'not_landed' for those of
    ``stored``.  One aggregation over both tables compares them, so nulls equal
    nulls and repeated pages combine before the shuffle."""
    page = ["dt", "hr", "body", "paging"]
    both = landed.select(*page, F.lit(True).alias("landed")).unionByName(
        stored.select(*page, F.lit(False).alias("landed"))
    )
    sides = both.groupBy(*page).agg(F.bool_or("landed").alias("landed"), F.bool_and("landed").alias("only_landed"))
    return sides.where("only_landed or not landed").select(
        *page, F.when(F.col("landed"), "not_stored").otherwise("not_landed").alias("state")
    )
