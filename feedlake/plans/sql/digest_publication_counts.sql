-- How often each distinct decoded digest text was published (DuckDB).
SELECT txt AS value, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT try(decode(value)) AS txt, "offset", "timestamp" FROM topic_records WHERE topic = 'event-digests')
WHERE txt IS NOT NULL
GROUP BY txt
