"""The lake: raw JSON landing, hour-partitioned curated Parquet stores.

Paths are arguments and may be any Hadoop URI (``s3a://``, ``hdfs://``,
``file:``).  Raw responses are JSON lines partitioned by api, endpoint, UTC
date and hour; curated stores are Parquet partitioned by ``dt`` and ``hr``.
Rewriting an hour uses dynamic partition overwrite, so a rerun replaces
exactly the hours it rebuilds and leaves every other hour untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas

RAW_PARTITIONS = ("api", "endpoint", "dt", "hr")


def one_line(payload) -> "F.Column":
    """A JSON text on one line.  Raw line breaks can only be white space between
    tokens in valid JSON (inside strings they are escaped), so replacing them
    with spaces keeps the value exactly."""
    return F.regexp_replace(payload, "[\r\n]", " ")


def land_raw_json(landed: DataFrame, root: str, mode: str = "append", batch_id: int | None = None) -> None:
    """Write each landed payload as one JSON line under its feed and fetch hour.

    ``landed`` needs api, endpoint, fetched_at and payload.  Spark names the
    files, so responses fetched in the same second never collide.  With
    ``batch_id`` the lines go under an extra ``batch=<id>`` folder inside the
    hour, written with dynamic partition overwrite, so writing the same batch
    again replaces it instead of adding to it.
    """
    parts = list(RAW_PARTITIONS)
    out = landed.select(
        "api",
        "endpoint",
        F.to_date("fetched_at").alias("dt"),
        F.hour("fetched_at").alias("hr"),
        one_line(F.col("payload")).alias("value"),
    )
    writer_mode = mode
    if batch_id is not None:
        out = out.withColumn("batch", F.lit(batch_id).cast("long"))
        parts.append("batch")
        writer_mode = "overwrite"
    # Rebalance on the partition columns: each task writes few hour folders,
    # and adaptive execution splits a hot hour across tasks.
    writer = out.hint("rebalance", *RAW_PARTITIONS).write.mode(writer_mode)
    if batch_id is not None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).text(root)


def scan_json_hour(
    spark: SparkSession,
    root: str,
    api: str,
    endpoint: str,
    hour: _dt.datetime | None = None,
    schema: T.StructType = schemas.EVENT_PAGE,
) -> DataFrame:
    """Landed responses of one feed (and one fetch hour, when given) read with a
    declared schema.  The feed and hour become partition filters, so only that
    hour's files are listed and read.  A missing root or hour gives no rows."""
    full = T.StructType(
        list(schema.fields)
        + [
            T.StructField("api", T.StringType()),
            T.StructField("endpoint", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("hr", T.IntegerType()),
        ]
    )
    try:
        df = spark.read.schema(full).json(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise
    df = df.where((F.col("api") == api) & (F.col("endpoint") == endpoint))
    if hour is not None:
        df = df.where((F.col("dt") == F.lit(hour.date())) & (F.col("hr") == hour.hour))
    return df


def scan_parquet_recursive(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under ``root``, across feeds and hours.  With a schema,
    files whose footers differ are read alike; without one, schemas are merged."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        return reader.schema(schema).parquet(root)
    return reader.option("mergeSchema", "true").parquet(root)


def write_hours(curated: DataFrame, root: str) -> None:
    """Replace the ``dt``/``hr`` partitions present in ``curated``, keeping all
    other hours, with the nested columns as declared."""
    (
        curated.hint("rebalance", "dt", "hr")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt", "hr")
        .parquet(root)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reaches."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def append_hours(curated: DataFrame, root: str) -> None:
    curated.hint("rebalance", "dt", "hr").write.mode("append").partitionBy("dt", "hr").parquet(root)


def read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(root)


def compact_store(spark: SparkSession, store: str, staging: str, schema: T.StructType, compact) -> None:
    """Rewrite every hour of the store at ``store`` with ``compact(rows)``.

    The compacted rows are first written to ``staging`` (a folder this call
    owns), then each hour partition of the store is replaced from there by a
    dynamic partition overwrite, so the store is never read and written by one
    job.  Readers may miss an hour while it is replaced; a store kept in versions
    (``sources.snapshots``) switches at once.
    """
    compact(read_store(spark, store, schema)).write.mode("errorifexists").parquet(staging)
    write_hours(spark.read.schema(schema).parquet(staging), store)
