"""DuckDB statements of what the subscriber jobs compute, used to check them.

They share the same building blocks: ids per stored file, subscribe commands,
permanent failures, the change log and the intervals.  The intervals here use
one plain window per subscriber, an independent formulation of the
skew-aware job.
"""

_BASE = r"""
WITH docs AS (
    SELECT file_id, saved_at, CASE WHEN json_valid(content) THEN content::JSON END AS j
    FROM subscriber_files
),
lists AS (
    SELECT file_id, saved_at,
        CASE WHEN json_type(j) = 'ARRAY' THEN j
             WHEN json_type(j) = 'OBJECT' AND json_type(j -> '$.subscribers') = 'ARRAY' THEN j -> '$.subscribers'
        END AS l
    FROM docs
),
elems AS (
    SELECT file_id, saved_at, unnest(CAST(l AS JSON[])) AS e FROM lists WHERE l IS NOT NULL
),
coerced AS (
    SELECT file_id, saved_at,
        CASE json_type(e)
            WHEN 'BIGINT' THEN try_cast(e AS BIGINT)
            WHEN 'UBIGINT' THEN try_cast(e AS BIGINT)
            WHEN 'DOUBLE' THEN CASE WHEN CAST(e AS DOUBLE) = floor(CAST(e AS DOUBLE))
                                    THEN try_cast(CAST(e AS DOUBLE) AS BIGINT) END
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(e ->> '$', '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                                     THEN try_cast(regexp_replace(e ->> '$', '^\s+|\s+$', '', 'g') AS BIGINT) END
        END AS subscriber_id
    FROM elems
),
by_file AS (
    SELECT DISTINCT file_id, subscriber_id, saved_at FROM coerced WHERE subscriber_id IS NOT NULL
),
stored AS (SELECT DISTINCT subscriber_id FROM by_file),
starts AS (
    SELECT DISTINCT update_id, chat_id, from_id AS subscriber_id, sent_at FROM chat_updates
    WHERE regexp_matches(text, '^\s*/start(@EventDigestBot)?(\s|$)') AND from_id IS NOT NULL
),
failures AS (
    SELECT DISTINCT attempt_id, chat_id, attempted_at FROM send_results
    WHERE NOT ok AND coalesce(contains(error, 'bot was blocked') OR contains(error, 'chat not found'), false)
),
registered AS (
    SELECT subscriber_id,
        CASE WHEN subscriber_id NOT IN (SELECT subscriber_id FROM stored) THEN min(sent_at) END AS registered_at
    FROM (SELECT subscriber_id, NULL::TIMESTAMPTZ AS sent_at FROM stored
          UNION ALL SELECT subscriber_id, sent_at FROM starts)
    GROUP BY subscriber_id
),
survivors AS (
    SELECT subscriber_id FROM registered
    WHERE subscriber_id NOT IN (SELECT chat_id FROM failures)
),
changes AS (
    SELECT 'file' AS origin, subscriber_id, saved_at AS ts, file_id AS seq, true AS active FROM by_file
    UNION ALL SELECT 'start', subscriber_id, sent_at, update_id, true FROM starts
    UNION ALL SELECT 'failure', chat_id, attempted_at, attempt_id, false FROM failures
),
ordered AS (
    SELECT *, lag(active) OVER (PARTITION BY subscriber_id ORDER BY ts, seq, active) AS prev FROM changes
),
transitions AS (SELECT * FROM ordered WHERE active <> coalesce(prev, false)),
paired AS (
    SELECT subscriber_id, ts AS valid_from, active,
        lead(ts) OVER (PARTITION BY subscriber_id ORDER BY ts, seq, active) AS valid_to
    FROM transitions
),
intervals AS (SELECT subscriber_id, valid_from, valid_to FROM paired WHERE active)
"""

STORED_IDS_BY_FILE_SQL = _BASE + "SELECT file_id, subscriber_id, saved_at FROM by_file"

STORED_SUBSCRIBER_SET_SQL = _BASE + "SELECT subscriber_id FROM stored"

UNSTORED_START_SENDERS_SQL = _BASE + """
SELECT subscriber_id, min(sent_at) AS first_start_at, count(DISTINCT update_id) AS starts
FROM starts WHERE subscriber_id NOT IN (SELECT subscriber_id FROM stored)
GROUP BY subscriber_id
"""

REGISTERED_SUBSCRIBERS_SQL = _BASE + "SELECT subscriber_id, registered_at FROM registered"

SURVIVING_SUBSCRIBERS_SQL = _BASE + "SELECT subscriber_id FROM survivors"

SUBSCRIBER_CHANGE_LOG_SQL = _BASE + "SELECT origin, subscriber_id, ts, seq, active FROM changes"

ACTIVE_INTERVALS_SQL = _BASE + "SELECT subscriber_id, valid_from, valid_to FROM intervals"

ACTIVE_AT_MID_MARCH_SQL = _BASE + """
SELECT DISTINCT subscriber_id FROM intervals
WHERE valid_from <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-03-15 00:00:00+00' < valid_to)
"""

DAILY_CHURN_SQL = _BASE + """,
touched AS (
    SELECT CAST(valid_from AS DATE) AS d FROM intervals
    UNION ALL SELECT CAST(valid_to AS DATE) FROM intervals WHERE valid_to IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM touched
)
SELECT day,
    (SELECT count(*) FROM intervals WHERE CAST(valid_from AS DATE) = day) AS opened,
    (SELECT count(*) FROM intervals WHERE CAST(valid_to AS DATE) = day) AS closed,
    (SELECT count(DISTINCT subscriber_id) FROM intervals
      WHERE valid_from <= CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
        AND (valid_to IS NULL OR CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' < valid_to)) AS active_end
FROM days
"""

RANKED_SURVIVORS_SQL = _BASE + """
SELECT subscriber_id, row_number() OVER (ORDER BY subscriber_id) AS position FROM survivors
"""
