-- Digest messages not yet on the digest topic, compared byte for byte (DuckDB).
WITH items AS (
    SELECT unnest(body) AS e FROM event_snapshots
),
fields AS (
    SELECT e.date_event AS t, e.title.en AS title_en,
        CASE WHEN len(e.coins) > 0 THEN e.coins[1].symbol END AS symbol
    FROM items
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?')
             THEN strftime(try_cast(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') END AS d
    FROM fields
),
msgs AS (
    SELECT DISTINCT CAST(
        CASE WHEN t IS NULL THEN json_object('summary', concat_ws(' — ', d, title_en || ' (' || symbol || ')'))
             ELSE json_object('timestamp', t, 'summary', concat_ws(' — ', d, title_en || ' (' || symbol || ')')) END
        AS VARCHAR) AS value
    FROM dated
),
published AS (
    SELECT try(decode(value)) AS value FROM topic_records WHERE topic = 'event-digests'
)
SELECT value FROM msgs WHERE value NOT IN (SELECT value FROM published WHERE value IS NOT NULL)
