-- Rows appended per distinct page in each curated hour (DuckDB).
WITH pages AS (
    SELECT dt, hr, count(*) AS appended, count(DISTINCT struct_pack(b := body, p := paging)) AS distinct_pages
    FROM event_snapshots GROUP BY dt, hr
),
ids AS (
    SELECT dt, hr, count(DISTINCT id) AS distinct_events
    FROM (SELECT dt, hr, unnest(body).id AS id FROM event_snapshots) GROUP BY dt, hr
)
SELECT p.dt, p.hr, appended, distinct_pages, coalesce(distinct_events, 0) AS distinct_events,
    appended / distinct_pages AS amplification
FROM pages p LEFT JOIN ids i ON i.dt = p.dt AND i.hr = p.hr
