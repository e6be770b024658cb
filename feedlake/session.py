"""Session helpers: time zone, scratch storage and sizing.

Every job renders dates in UTC, so jobs pin the session time zone.  Jobs that
write intermediate or final tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); a folder is created only when the
setting is absent on a local master, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# A Parquet writer guesses from the rows so far how many more fit into a page or row
# group.  Where a message of megabytes follows thousands of short ones, once for every
# subscriber, it would hold gigabytes until it looks again; so it looks after few rows.
WRITER_CHECKS = {
    "parquet.page.size.check.estimate": "false",
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
}


def builder(app_name: str = "feedlake", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings feedlake jobs assume."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        # Publish-once streams keep one state key per distinct message; RocksDB
        # keeps that state on local disk instead of the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all feed times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every feedlake job relies on.

    UTC rendering of dates and hours, JSON objects with a repeated key read as
    valid (the last value wins), as the JSON standard allows them, and Parquet
    writers whose memory does not grow with the length of a message.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for name, value in WRITER_CHECKS.items():
        spark.conf.set(name, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh folder is made and
    registered, so tests run unchanged.  On a cluster the setting must exist:
    a machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(
        CHECKPOINT_CONF, None
    )
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; feedlake needs a shared folder for its tables"
        )
    root = tempfile.mkdtemp(prefix="feedlake-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "feedlake-runs", f"{name}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
