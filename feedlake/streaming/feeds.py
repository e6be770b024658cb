"""Streams over fetch responses: landing and curation.

Fetch responses arrive as a stream; requests and the feed catalog are static
tables joined to each micro-batch.  Curation deduplicates against the curated
store itself: a batch's pages are compared with the pages already stored for
the hours it touches, so the dedup state is the store (bounded by disk, not by
executor memory) and late responses still reach their own fetch hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import feeds, schemas
from feedlake.functions.json import json_text
from feedlake.operators import curate as cur
from feedlake.operators import responses as resp
from feedlake.sources import lake
from feedlake.streaming.common import read_batches, start, write_batch


def land_responses(
    responses: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    raw_root: str,
    report_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Land each landed payload once under api/endpoint/date/hour and keep a
    report row per response, across restarts on ``checkpoint``."""
    classified = resp.with_feed(resp.classify(responses), requests, catalog)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            landed = batch.where(F.col("landed")).select("api", "endpoint", "fetched_at", "payload")
            lake.land_raw_json(landed, raw_root, batch_id=batch_id)
            write_batch(resp.landing_report(batch), report_root, batch_id)
        finally:
            batch.unpersist()

    return start(classified, handle, checkpoint, available_now)


def _page_key(*cols) -> "F.Column":
    return F.sha2(json_text(F.struct(*cols)), 256)


# What the index of stored pages holds, by hour and batch.
PAGE_INDEX = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("hr", T.IntegerType()), T.StructField("page_key", T.StringType()),
])


def page_index(spark: SparkSession, store: str, kind: str) -> str:
    """The folder beside ``store`` with a hash of every stored page; built if a filled store lacks it."""
    index = f"{store.rstrip('/')}-pages"
    if not lake.exists(spark, index) and lake.exists(spark, store):
        content, schema = _content(kind)
        keys = read_batches(spark, store, schema).select("dt", "hr", "batch", _page_key(*content).alias("page_key"))
        keys.write.partitionBy("dt", "hr", "batch").parquet(index)
    return index


def curate_stream(
    responses: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    store: str,
    checkpoint: str,
    kind: str = feeds.KIND_EVENTS,
    available_now: bool = True,
):
    """Keep curating landed pages of ``kind`` into ``store`` (partitioned by
    dt, hr, batch), one row per distinct page per fetch hour over the stream's
    life.  ``processed_time`` is the batch's run time."""
    classified = resp.with_feed(resp.classify(responses), requests, catalog)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = resp.landed_of_kind(batch, kind)
        if kind == feeds.KIND_EVENTS:
            curated = cur.curate_event_pages(resp.parse_event_pages(landed))
        else:
            curated = cur.curate_news_pages(resp.parse_news_pages(landed))
        store_new_pages(curated, store, batch_id, kind)

    return start(classified, handle, checkpoint, available_now)


def store_new_pages(curated: DataFrame, store: str, batch_id: int, kind: str = feeds.KIND_EVENTS) -> None:
    """Write the pages of one micro-batch that ``store`` does not hold yet for
    their hour, under ``batch=<batch_id>``.  Pages are looked up by hash in the
    index of the hours that the batch touches, so stored pages are not read again.
    A rerun of the batch ignores its own earlier output, so each page is stored once
    per hour."""
    spark = curated.sparkSession
    content, schema = _content(kind)
    curated = curated.withColumn("page_key", _page_key(*content)).persist()
    try:
        index = page_index(spark, store, kind)
        stored = read_batches(spark, index, PAGE_INDEX).where(F.col("batch") != batch_id)
        # One value per hour of the batch: as literals they prune the store's partitions.
        hour = F.concat_ws(" ", "dt", "hr")
        touched = [r[0] for r in curated.select(hour).distinct().collect()]
        existing = stored.where(hour.isin(touched)).select("dt", "hr", "page_key")
        fresh = curated.join(existing, ["dt", "hr", "page_key"], "left_anti").persist()
        write_batch(fresh.select(*[f.name for f in schema.fields]), store, batch_id, ("dt", "hr"))
        write_batch(fresh.select(*PAGE_INDEX.fieldNames()), index, batch_id, ("dt", "hr"))
        fresh.unpersist()
    finally:
        curated.unpersist()


def _content(kind: str):
    if kind == feeds.KIND_EVENTS:
        return ("body", "paging"), schemas.CURATED_EVENTS
    return ("source", "count", "articles"), schemas.CURATED_NEWS


def curate_raw_stream(
    spark: SparkSession,
    raw_root: str,
    api: str,
    endpoints: tuple[str, ...],
    store: str,
    checkpoint: str,
    kind: str = feeds.KIND_EVENTS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep curating the landed raw JSON lake itself: a file stream over
    ``raw_root`` (partition folders api/endpoint/dt/hr) read with the declared
    page schema, filtered to the feed, each micro-batch's distinct pages
    added to their fetch hour in ``store``."""
    page = schemas.EVENT_PAGE if kind == feeds.KIND_EVENTS else schemas.NEWS_PAGE
    schema = T.StructType(
        list(page.fields)
        + [
            T.StructField("api", T.StringType()),
            T.StructField("endpoint", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("hr", T.IntegerType()),
        ]
    )
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.json(raw_root).where((F.col("api") == api) & F.col("endpoint").isin(*endpoints))
    content, _schema = _content(kind)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = cur.drop_fields(batch, "source") if kind == feeds.KIND_EVENTS else batch
        distinct = cur.dedup_rows(rows.select("dt", "hr", *content), ["dt", "hr", *content])
        curated = cur.stamp_processed_time(distinct).select(*content, "processed_time", "dt", "hr")
        store_new_pages(curated, store, batch_id, kind)

    return start(pages, handle, checkpoint, available_now)


def read_curated(spark: SparkSession, store: str, kind: str = feeds.KIND_EVENTS) -> DataFrame:
    schema = schemas.CURATED_EVENTS if kind == feeds.KIND_EVENTS else schemas.CURATED_NEWS
    return read_batches(spark, store, schema).drop("batch")
