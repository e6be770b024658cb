"""DuckDB statements stating what jobs return, keyed by job name.

They are checks, not the jobs: each runs over the same Parquet tables,
registered as views under their table names, and must give the same rows as
the Spark job.  Jobs whose result is approximate, written to storage with run
times, or formatted by rules SQL cannot state (JSON re-indenting) have none.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

_FILES = {
    "event_digest": "distinct_digest_messages.sql",
    "digest_unpublished": "unpublished_digest_messages.sql",
    "event_item_dedup": "distinct_listed_events.sql",
    "event_field_quality": "event_field_counts.sql",
    "curate_amplification": "curated_write_amplification.sql",
    "digest_republish_counts": "digest_publication_counts.sql",
    "topic_records_decode": "decoded_topic_records.sql",
    "poll_reconcile": "poll_attempts.sql",
    "feed_health_hourly": "hourly_fetch_health.sql",
    "ingest_feeds": "fetch_landing_report.sql",
    "failure_classes": "classified_failures.sql",
    "pending_redeliveries": "transient_only_deliveries.sql",
    "delivery_summary_per_record": "record_delivery_outcomes.sql",
    "chat_delivery_health": "chat_delivery_counts.sql",
}

_CONSTANTS = {
}


def expected_sql() -> dict[str, str]:
    out = {}
    for name, fname in _FILES.items():
        with open(os.path.join(_SQL_DIR, fname), encoding="utf-8") as f:
            out[name] = f.read()
    out.update(_CONSTANTS)
    return out
