-- Each failed delivery attempt, permanent or transient (DuckDB).
SELECT DISTINCT attempt_id, chat_id, attempted_at, error,
    coalesce(contains(error, 'bot was blocked') OR contains(error, 'chat not found'), false) AS permanent
FROM send_results WHERE NOT ok
