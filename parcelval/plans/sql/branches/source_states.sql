SELECT source_id, count(*) AS check_count, count(*) FILTER (action = 'fit') AS fit_count,
       count(*) FILTER (action = 'failed') AS failed_count, last(action ORDER BY turn) AS last_action,
       last(model_file_id ORDER BY turn) AS model_file_id,
       last(model_modified_at ORDER BY turn) AS model_modified_at
FROM replayed_checks
GROUP BY source_id
