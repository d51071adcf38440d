WITH forms AS (
    SELECT DISTINCT *,
           CASE WHEN algorithm IS NULL OR algorithm IN ('linear', 'best') THEN 'linear'
                WHEN algorithm = 'random_forest' THEN algorithm END AS model
    FROM quote_requests)
SELECT * FROM ($checked_forms)
