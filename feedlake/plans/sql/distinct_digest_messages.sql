-- Distinct digest messages of every listed event in the curated store (DuckDB).
WITH items AS (
    SELECT unnest(body) AS e FROM event_snapshots
),
fields AS (
    SELECT
        e.date_event AS t,
        e.title.en AS title_en,
        CASE WHEN len(e.coins) > 0 THEN e.coins[1].symbol END AS symbol
    FROM items
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?')
             THEN strftime(try_cast(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') END AS d
    FROM fields
),
summed AS (
    SELECT t, concat_ws(' — ', d, title_en || ' (' || symbol || ')') AS summary FROM dated
)
SELECT DISTINCT CAST(
    CASE WHEN t IS NULL THEN json_object('summary', summary)
         ELSE json_object('timestamp', t, 'summary', summary) END AS VARCHAR) AS value
FROM summed
