WITH examples AS (
    SELECT file_id AS model,
           row_number() OVER (PARTITION BY file_id ORDER BY md5('split:42:' || row_no), row_no)
               <= clean_rows // 5 AS is_test,
           [area_m2, frontage_m, road_width_m, district_code, price_per_m2_million] AS x
    FROM file_rows_in_range JOIN file_cleaning_outcomes USING (file_id)
    WHERE is_clean AND status = 'usable')
SELECT model AS file_id, train_count, test_count, intercept, slopes[1] AS coef_area,
       slopes[2] AS coef_frontage, slopes[3] AS coef_road, slopes[4] AS coef_district, mae, rmse, r2
FROM ($fitted_models)
