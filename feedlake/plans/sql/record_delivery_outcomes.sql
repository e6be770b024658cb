-- Delivery outcomes per topic record (DuckDB).
WITH a AS (SELECT DISTINCT * FROM send_results)
SELECT topic, "partition", "offset", count(*) AS attempts, count(DISTINCT chat_id) AS chats,
    count(DISTINCT chat_id) FILTER (WHERE ok) AS chats_ok,
    count(DISTINCT chat_id) FILTER (WHERE NOT ok AND coalesce(contains(error, 'bot was blocked') OR contains(error, 'chat not found'), false)) AS chats_permanent,
    min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM a GROUP BY topic, "partition", "offset"
