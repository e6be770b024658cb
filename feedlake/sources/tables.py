"""Readers of the workload's tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Some tables
log rows twice as exact copies; the readers here drop them with ``distinct``,
a hash aggregate keyed on the whole row (no sort, copies combined map-side),
which spreads evenly even when one chat or author holds many rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_catalog")


def poll_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled polls, one row per request_id (logged copies dropped).  The
    parameter map is not read: map columns cannot be compared for copies, and
    no job needs it."""
    return read_table(spark, tables_dir, "poll_requests").select(
        "request_id", "feed_id", "scheduled_at", "url"
    ).distinct()


def poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_responses")


def event_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_snapshots")


def post_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw post-stream chunks, one row per chunk_id (logged copies dropped).

    A chunk replayed after a reconnect has a new chunk_id and is kept."""
    return read_table(spark, tables_dir, "post_chunks").distinct()


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def chat_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot updates, one row per update_id (logged copies dropped)."""
    return read_table(spark, tables_dir, "chat_updates").distinct()


def subscriber_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriber_files")


def chat_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes in what the chat service answers for a chat."""
    return read_table(spark, tables_dir, "chat_states")


def send_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery attempts, one row per attempt_id (logged copies dropped)."""
    return read_table(spark, tables_dir, "send_results").distinct()
