-- Subscribe commands and their senders (DuckDB).
SELECT DISTINCT update_id, chat_id, from_id AS subscriber_id, sent_at
FROM chat_updates
WHERE regexp_matches(text, '^\s*/start(@EventDigestBot)?(\s|$)') AND from_id IS NOT NULL
