-- Delivery health per chat (DuckDB).
WITH a AS (SELECT DISTINCT * FROM send_results),
f AS (SELECT *, NOT ok AND coalesce(contains(error, 'bot was blocked') OR contains(error, 'chat not found'), false) AS perm FROM a)
SELECT chat_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS ok_count,
    count(*) FILTER (WHERE NOT ok) AS failed_count, count(*) FILTER (WHERE perm) AS permanent_count,
    min(attempted_at) FILTER (WHERE perm) AS first_permanent_at, max(attempted_at) AS last_attempt_at
FROM f GROUP BY chat_id
