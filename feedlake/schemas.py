"""Declared schemas of the feed payloads and stores.

Payloads are always read with these schemas, never inferred: inference drifts
between runs (an always-empty array infers as ``array<string>``, a bad line adds
``_corrupt_record``), and nested pruning only works with a narrow read schema.
Field order inside structs is the declared order; JSON text produced from them
follows it.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORY = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

COIN = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

TITLE = T.StructType([T.StructField("en", T.StringType())])

# One listed calendar event.  Keys in alphabetical order, as the curated store
# holds them.
EVENT_ITEM = T.StructType(
    [
        T.StructField("can_occur_before", T.BooleanType()),
        T.StructField("categories", T.ArrayType(CATEGORY)),
        T.StructField("coins", T.ArrayType(COIN)),
        T.StructField("date_event", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", TITLE),
        T.StructField("votes", T.LongType()),
    ]
)

EVENT_BODY = T.ArrayType(EVENT_ITEM)

PAGING = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("max", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)

# An event page as the calendar API returns it; ``source`` names the serving node.
EVENT_PAGE = T.StructType(
    [
        T.StructField("body", EVENT_BODY),
        T.StructField("paging", PAGING),
        T.StructField("source", T.StringType()),
    ]
)

ARTICLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("published_on", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("upvotes", T.LongType()),
    ]
)

NEWS_PAGE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]
)

# The curated event store: a page without its serving node, stamped and
# partitioned by fetch hour.
CURATED_EVENTS = T.StructType(
    [
        T.StructField("body", EVENT_BODY),
        T.StructField("paging", PAGING),
        T.StructField("processed_time", T.TimestampType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hr", T.IntegerType()),
    ]
)

CURATED_NEWS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
        T.StructField("processed_time", T.TimestampType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hr", T.IntegerType()),
    ]
)

# A topic record, with the columns of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The fields of a social post line ``{"data": {...}}`` that are kept.
POST_DATA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("filename", T.StringType()),
    ]
)

DELIVERY_RESULT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

# The deliveries of the offsets first to last to one subscriber, which all went alike.
DELIVERY_RUN = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

SUBSCRIBER_CHANGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("active", T.BooleanType()),
    ]
)
