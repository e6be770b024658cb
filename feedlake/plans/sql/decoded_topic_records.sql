-- Every topic record with its UTF-8 validity and decoded text (DuckDB).
SELECT topic, "partition", "offset", try(decode(value)) IS NOT NULL AS valid, try(decode(value)) AS text
FROM topic_records
