"""Distributed fetching: a request table in, a response table out.

Requests are spread over tasks; each task opens one session of the injected
transport and fetches its requests one by one, with a timeout.  A failed
fetch becomes a response row with ``error`` set, never an exception that stops
the other fetches.  Results are meant to be written once (see
``plans.ingest.ingest``) before anything branches on them, because Spark may
run a task again and a second fetch can answer differently.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A failed fetch is repeated after this time.
RETRY_AFTER = _dt.timedelta(minutes=5)

RESPONSE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("api", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# A transport fetches one URL: (url, params, headers, timeout_s) -> (status, body).
# It raises on a transport failure (no status).
Transport = Callable[[str, dict, dict, float], tuple[int, str]]


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _is_json(body: str) -> bool:
    """Whether the body is one JSON value; NaN and Infinity are none."""
    try:
        # Numbers stay text: their length and precision do not matter here.
        json.loads(body, parse_int=str, parse_float=str, parse_constant=_not_json)
    except (ValueError, TypeError, RecursionError):
        return False
    return True


def api_fetch(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    headers: dict[str, str] | None = None,
    timeout_s: float = 30.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every request (columns request_id, api, endpoint, url, params).

    ``make_transport`` is called once per task (one HTTP session per task).
    Credentials come in ``headers`` from the caller's environment and never
    enter a table.  A status other than 200 or a body that is not JSON is
    a failed fetch: the row keeps the status and carries an ``error``.  ``payload``
    is the body as it came.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    cols = requests.select("request_id", "api", "endpoint", "url", "params").repartition(n, "request_id")
    hdrs = dict(headers or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                params = dict(row["params"] or {})
                fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, payload, error = None, None, None
                try:
                    status, body = transport(row["url"], params, hdrs, timeout_s)
                    if status != 200:
                        error = f"HTTP {status}"
                    elif not _is_json(body):
                        error = "response is not JSON"
                    payload = body
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append(
                    (row["request_id"], row["api"], row["endpoint"], fetched_at, status, payload, error)
                )
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE.fields])

    return cols.mapInPandas(run, RESPONSE)


def retry_table(failed: DataFrame, requests: DataFrame, after: _dt.timedelta = RETRY_AFTER) -> DataFrame:
    """The failed fetches' requests with the time ``due_at`` at which each is to be fetched again."""
    due = failed.select("request_id", (F.col("fetched_at") + F.lit(after)).alias("due_at"))
    return requests.join(due.groupBy("request_id").agg(F.max("due_at").alias("due_at")), "request_id")


def due_retries(retries: DataFrame, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(due, waiting) of a retry table: what to fetch with the next polls, and what to keep."""
    is_due = F.col("due_at") <= F.lit(now)
    return retries.where(is_due).drop("due_at"), retries.where(~is_due)


def split_fetch_errors(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(succeeded, failed) responses, split on ``error``.  Materialize
    ``responses`` first (write it once) so both sides see the same fetches."""
    return responses.where(responses["error"].isNull()), responses.where(responses["error"].isNotNull())
