-- Per curated hour, counts of listed events with missing or unreadable fields (DuckDB).
WITH hours AS (SELECT DISTINCT dt, hr FROM event_snapshots),
items AS (SELECT dt, hr, unnest(body) AS e FROM event_snapshots),
flags AS (
    SELECT dt, hr,
        e.title.en IS NULL AS null_title,
        coalesce(len(e.coins), 0) = 0 AS no_coin,
        e.date_event IS NULL AS null_date,
        e.date_event IS NOT NULL AND NOT (
            regexp_full_match(e.date_event, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?')
            AND try_cast(e.date_event AS TIMESTAMPTZ) IS NOT NULL) AS bad_date,
        coalesce(regexp_matches(e.title.en, '^\s|\s$'), false) AS padded_title
    FROM items
)
SELECT h.dt, h.hr,
    count(f.dt) AS items,
    count(*) FILTER (WHERE f.null_title) AS null_title,
    count(*) FILTER (WHERE f.no_coin) AS no_coin,
    count(*) FILTER (WHERE f.null_date) AS null_date,
    count(*) FILTER (WHERE f.bad_date) AS bad_date,
    count(*) FILTER (WHERE f.padded_title) AS padded_title
FROM hours h LEFT JOIN flags f ON f.dt = h.dt AND f.hr = h.hr
GROUP BY h.dt, h.hr
