-- Each distinct listed event once, with first/last stamp and pages holding it (DuckDB).
WITH per_page AS (
    SELECT processed_time, unnest(list_distinct(body)) AS e FROM event_snapshots
)
SELECT e.id AS event_id, e.can_occur_before, e.categories, e.coins, e.date_event, e.source, e.title, e.votes,
    min(processed_time) AS first_seen, max(processed_time) AS last_seen, count(*) AS pages
FROM per_page WHERE e IS NOT NULL
GROUP BY e
