WITH saved AS (
    SELECT session_id, 8 + generate_subscripts(recent, 1) AS position, unnest(recent) AS entry
    FROM saved_sessions),
entries AS (
    SELECT * FROM recent_quotes
    UNION ALL BY NAME
    SELECT session_id, position, entry.* FROM saved WHERE entry IS NOT NULL),
numbered AS (
    SELECT * REPLACE (
        CAST(row_number() OVER (PARTITION BY session_id ORDER BY position) AS INTEGER) AS position)
    FROM entries)
SELECT * FROM numbered WHERE position <= 8
