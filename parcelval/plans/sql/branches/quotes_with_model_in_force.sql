WITH last_of_instant AS (
    SELECT source_id, checked_at, check_id, IF(action = 'failed', NULL, model_file_id) AS file_id
    FROM replayed_checks
    QUALIFY check_id = max(check_id) OVER (PARTITION BY source_id, checked_at)),
matched AS (
    SELECT request_id, check_id, file_id, area_m2,
           CASE WHEN file_id IS NOT NULL THEN greatest(0, intercept + coef_area * area_m2
               + coef_frontage * frontage_m + coef_road * road_width_m
               + coef_district * district_code) END AS unit
    FROM (SELECT * FROM checked_requests WHERE error IS NULL AND model = 'linear') request
    ASOF LEFT JOIN last_of_instant seen ON seen.source_id = request.source_id AND checked_at <= ts
    LEFT JOIN file_linear_models USING (file_id))
SELECT request_id, check_id, IF(file_id IS NULL, 'no_model', 'priced') AS status,
       file_id AS model_file_id, unit AS price_per_m2_million, unit * area_m2 AS price_million_vnd
FROM matched
