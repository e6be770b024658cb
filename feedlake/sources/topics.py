"""Topics: publishing keyless records and reading records back.

Two transports share one interface:

* ``kafka`` -- Spark's Kafka source and sink (needs the Kafka connector on the
  classpath and a reachable broker);
* ``files`` -- a file-backed topic: Parquet under ``<root>/topic=<name>/``
  with the Kafka source's columns, usable as a batch or a streaming source.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.session import run_dir
from feedlake.sources.lake import exists


def last_offset(spark: SparkSession, topic: str, root: str, partition: int = 0) -> int:
    """The greatest offset of a partition of a file-backed topic; -1 if it has none."""
    records = topic_scan(spark, [topic], root, streaming=False)
    return records.where(F.col("partition") == partition).agg(F.coalesce(F.max("offset"), F.lit(-1))).first()[0]


def with_offsets(placed: DataFrame, after: int) -> DataFrame:
    """The rows with an ``offset`` each, without gaps, going on from ``after``.

    ``place`` is what ``monotonically_increasing_id`` gave each row when the rows were
    stored: its upper bits name the task, the lower ones count the task's rows.
    Only the number of rows per task is summed up in order.
    """
    placed = placed.withColumn("task", F.shiftright("place", 33))
    tasks = placed.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    first = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("first"))
    number = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(first, "task").withColumn("offset", F.lit(after + 1) + F.col("first") + number).drop(
        "place", "task", "first"
    )


def topic_publish(
    df: DataFrame,
    topic: str,
    root: str | None = None,
    transport: str = "files",
    kafka_options: dict[str, str] | None = None,
    timestamp: Column | None = None,
    after: int = -1,
) -> None:
    """Publish the ``value`` column of ``df`` as keyless records on ``topic``.

    With the file transport the records join partition 0: their offsets go on from
    its last one, or from ``after`` if that is greater, and ``timestamp`` is the
    publish time unless given.  One publisher at a time may write to a file-backed topic.
    """
    if transport == "kafka":
        (
            df.select(F.col("value").cast("string").alias("value"))
            .write.format("kafka")
            .options(**(kafka_options or {}))
            .option("topic", topic)
            .save()
        )
        return
    if root is None:
        raise ValueError("a file-backed topic needs a root folder")
    spark = df.sparkSession
    staged = run_dir(spark, "topic_publish")
    values = df.select(F.encode(F.col("value").cast("string"), "UTF-8").alias("value"))
    values.withColumn("place", F.monotonically_increasing_id()).write.parquet(staged)
    folder = os.path.join(root, f"topic={topic}")
    if exists(spark, folder):
        after = max(after, last_offset(spark, topic, root))
    out = with_offsets(spark.read.parquet(staged), after).select(
        F.lit(0).alias("partition"), "offset",
        (F.current_timestamp() if timestamp is None else timestamp).alias("timestamp"), "value",
    )
    out.write.mode("append").parquet(folder)


def publish_rows(rows: DataFrame, topic: str, run_root: str, value: str = "value", topic_root: str | None = None) -> DataFrame:
    """Publish column ``value`` of ``rows`` on a file-backed topic and return the rows.

    The rows are stored under ``run_root`` first, so what is returned is what was
    published, and it is computed once.  The topic lies under ``topic_root``, or
    beside the rows."""
    rows.write.parquet(f"{run_root}/rows")
    stored = rows.sparkSession.read.parquet(f"{run_root}/rows")
    topic_publish(stored.select(F.col(value).alias("value")), topic, topic_root or f"{run_root}/topics")
    return stored


def topic_scan(
    spark: SparkSession,
    topics: list[str],
    root: str | None = None,
    starting: str = "latest",
    streaming: bool = True,
    transport: str = "files",
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of several topics as one (streaming) DataFrame, each keeping its topic.

    A new streaming Kafka consumer starts at ``starting`` ('latest' like the bot, or
    'earliest'); a batch read always takes the topic from its start.  A streaming
    file topic reads files as they appear.
    """
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .options(**(kafka_options or {}))
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting if streaming else "earliest")
            .load()
        )
        return df.select(*[f.name for f in schemas.TOPIC_RECORD.fields])
    if root is None:
        raise ValueError("a file-backed topic needs a root folder")
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schemas.TOPIC_RECORD).parquet(root)
    return df.where(F.col("topic").isin(*topics))
