WITH changes AS (
    SELECT session_id, ts, model FROM checked_page_requests
    WHERE error IS NULL AND session_id IS NOT NULL
    UNION ALL
    SELECT session_id, saved_at, 'saved' FROM saved_sessions),
marked AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 14 DAY AS lapsed
    FROM changes),
numbered AS (
    SELECT *, 1 + count(*) FILTER (lapsed) OVER (PARTITION BY session_id ORDER BY ts) AS number
    FROM marked)
SELECT session_id, number::INTEGER AS lifetime_no, min(ts) AS started_at,
       max(ts) + INTERVAL 14 DAY AS expires_at, bool_or(model = 'saved') AS has_saved,
       count(*) FILTER (model = 'linear') AS linear_quotes,
       count(*) FILTER (model = 'random_forest') AS forest_quotes,
       coalesce(max(ts) + INTERVAL 14 DAY <= (SELECT max(ts) FROM page_hits), false) AS expired
FROM numbered
GROUP BY session_id, number
