"""Object keys of landed responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake import feeds


def landing_key(api: Column, endpoint: Column, fetched_at: Column) -> Column:
    """``raw_data/<api>/<endpoint>/yyyy/MM/dd/HH/data_yyyyMMddHHmmss.json``.

    Times are rendered in the session time zone (UTC in feedlake jobs).  The key
    is a report column: Spark names the files it writes itself, so two
    responses fetched in the same second never overwrite each other.
    """
    return F.concat_ws(
        "/",
        F.lit(feeds.LANDING_PREFIX),
        api,
        endpoint,
        F.date_format(fetched_at, "yyyy/MM/dd/HH"),
        F.concat(F.lit("data_"), F.date_format(fetched_at, "yyyyMMddHHmmss"), F.lit(".json")),
    )


def fetch_hour(fetched_at: Column) -> tuple[Column, Column]:
    """The UTC date and hour of a fetch time, the partition of its raw and curated rows."""
    return F.to_date(fetched_at).alias("dt"), F.hour(fetched_at).alias("hr")
