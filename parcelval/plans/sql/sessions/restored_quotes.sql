WITH views AS (
    SELECT hit.hit_id, hit.session_id, hit.model,
           last_value(request.hit_id IGNORE NULLS) OVER (
               PARTITION BY hit.session_id, hit.model ORDER BY hit.ts, hit.hit_id) AS quote_hit_id
    FROM form_page_hits hit
    LEFT JOIN page_requests request
        ON request.hit_id = hit.hit_id AND error IS NULL AND request.session_id IS NOT NULL
    QUALIFY given IS NULL),
with_saved AS (
    SELECT views.*, IF(model = 'linear', last_linear, last_forest) AS saved
    FROM views LEFT JOIN saved_sessions USING (session_id))
SELECT seen.hit_id, seen.model,
       CASE WHEN quote_hit_id IS NOT NULL THEN 'hit'
            WHEN saved IS NOT NULL THEN 'saved' ELSE 'default' END AS origin,
       quote_hit_id,
       CASE origin WHEN 'hit' THEN request.area_m2 WHEN 'saved' THEN saved.area_m2
            ELSE 100 END AS area_m2,
       CASE origin WHEN 'hit' THEN request.frontage_m WHEN 'saved' THEN saved.frontage_m
            ELSE 5 END AS frontage_m,
       CASE origin WHEN 'hit' THEN request.road_width_m WHEN 'saved' THEN saved.road_width_m
            ELSE 7.5 END AS road_width_m,
       CASE origin WHEN 'hit' THEN request.district WHEN 'saved' THEN saved.district
            ELSE 'Cam Le' END AS district
FROM with_saved seen LEFT JOIN page_requests request ON request.hit_id = quote_hit_id
