-- Deliveries that never succeeded and failed only transiently (DuckDB).
WITH a AS (SELECT DISTINCT * FROM send_results),
g AS (
    SELECT topic, "partition", "offset", chat_id, count(*) AS attempts,
        bool_or(ok) AS any_ok,
        bool_or(NOT ok AND coalesce(contains(error, 'bot was blocked') OR contains(error, 'chat not found'), false)) AS any_perm,
        arg_max(attempted_at, (attempted_at, attempt_id)) AS last_attempt_at,
        arg_max(error, (attempted_at, attempt_id)) AS last_error
    FROM a GROUP BY ALL
)
SELECT topic, "partition", "offset", chat_id, attempts, last_attempt_at, last_error
FROM g WHERE NOT any_ok AND NOT any_perm
