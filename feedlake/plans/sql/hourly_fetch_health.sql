-- Hourly fetch health per feed (DuckDB).
WITH req AS (SELECT DISTINCT request_id, feed_id, scheduled_at FROM poll_requests)
SELECT r.feed_id, date_trunc('hour', p.fetched_at) AS hour, count(*) AS attempts,
    count(*) FILTER (WHERE p.status = 200 AND json_valid(p.payload)) AS landed,
    count(*) FILTER (WHERE p.status IS NOT NULL AND p.status <> 200) AS http_errors,
    count(*) FILTER (WHERE p.status IS NULL) AS transport_errors,
    count(*) FILTER (WHERE p.status = 200 AND NOT coalesce(json_valid(p.payload), false)) AS not_json,
    count(*) FILTER (WHERE p.fetched_at > r.scheduled_at + INTERVAL 1 HOUR) AS late
FROM poll_responses p JOIN req r ON r.request_id = p.request_id
GROUP BY r.feed_id, date_trunc('hour', p.fetched_at)
