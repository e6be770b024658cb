"""feedlake: Spark-native feed ingestion, curation, digest and notification jobs.

The library turns polled JSON feeds (calendar events, news articles, social
posts) into curated Parquet stores, one-line digest messages on topics, and a
per-subscriber outbox, as composable DataFrame and Structured Streaming
operators.

Layout:

* ``feedlake.functions`` -- Column -> Column expressions (JSON checks, digest
  formatting, HTML escaping, id coercion).
* ``feedlake.operators`` -- DataFrame -> DataFrame steps (digest, curation,
  rendering, subscribers, delivery, metrics).
* ``feedlake.sources`` -- table readers and the sinks at the edges (raw JSON
  landing, hour-partitioned Parquet, file-backed topics, snapshots).
* ``feedlake.streaming`` -- the same steps as restartable streams.
* ``feedlake.plans`` -- end-to-end jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle feedlake's functions by value, so Python workers on executors run
    its UDFs without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
