-- One fetch report row per response of a known poll (DuckDB).
WITH req AS (SELECT DISTINCT request_id, feed_id FROM poll_requests),
j AS (
    SELECT p.response_id, p.request_id, c.api, c.endpoint, p.fetched_at, p.status,
        CASE WHEN p.status IS NULL THEN 'transport' WHEN p.status <> 200 THEN 'http'
             WHEN coalesce(json_valid(p.payload), false) THEN 'ok' ELSE 'not_json' END AS reason
    FROM poll_responses p JOIN req r ON r.request_id = p.request_id
    LEFT JOIN feed_catalog c ON c.feed_id = r.feed_id
)
SELECT response_id, request_id, api, endpoint, fetched_at, status, reason = 'ok' AS landed, reason,
    CASE WHEN reason = 'ok' THEN 'raw_data/' || api || '/' || endpoint || '/'
        || strftime(fetched_at AT TIME ZONE 'UTC', '%Y/%m/%d/%H') || '/data_'
        || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '.json' END AS landing_key
FROM j
