WITH forms AS (
    SELECT hit_id, session_id, ts, model, given['area_m2'] AS area_m2,
           given['frontage_m'] AS frontage_m, given['road_width_m'] AS road_width_m,
           given['district'] AS district
    FROM form_page_hits
    WHERE given[IF(model = 'linear', 'predict', 'rf_predict')] = '1')
SELECT * FROM ($checked_forms)
