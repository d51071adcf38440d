-- The refresh rule as the loop that it is, one check of every source per iteration.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY checked_at, check_id) AS turn
    FROM source_checks LEFT JOIN file_cleaning_outcomes USING (file_id)),
states (source_id, turn, action, model_file_id, model_modified_at) AS (
    SELECT DISTINCT source_id, 0::BIGINT, '', NULL::BIGINT, NULL::TIMESTAMP FROM numbered
    UNION ALL
    SELECT source_id, turn, decided, IF(decided = 'fit', file_id, model_file_id),
           IF(decided = 'fit', modified_at, model_modified_at)
    FROM (
        SELECT next.*, model_file_id, model_modified_at,
               CASE WHEN modified_at = model_modified_at THEN 'reuse'
                    WHEN modified_at IS NOT NULL AND status = 'usable' THEN 'fit'
                    ELSE 'failed' END AS decided
        FROM states
        JOIN numbered next ON next.source_id = states.source_id AND next.turn = states.turn + 1))
SELECT check_id, checked_at, states.* FROM states JOIN numbered USING (source_id, turn)
