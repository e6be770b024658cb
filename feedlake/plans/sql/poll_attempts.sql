-- Scheduled polls reconciled with their fetch attempts (DuckDB).
WITH req AS (SELECT DISTINCT request_id, feed_id, scheduled_at FROM poll_requests),
att AS (
    SELECT request_id, count(*) AS attempts,
        bool_or(coalesce(status = 200 AND json_valid(payload), false)) AS landed,
        min(fetched_at) AS first_fetched_at,
        min(fetched_at) FILTER (WHERE status = 200 AND json_valid(payload)) AS first_landed_at
    FROM poll_responses GROUP BY request_id
)
SELECT r.request_id, r.feed_id, r.scheduled_at, coalesce(a.attempts, 0) AS attempts,
    coalesce(a.landed, false) AS landed, a.first_fetched_at, coalesce(a.attempts, 0) > 1 AS retried,
    (epoch_us(a.first_landed_at) - epoch_us(r.scheduled_at)) / 1e6 AS lag_seconds
FROM req r LEFT JOIN att a ON a.request_id = r.request_id
