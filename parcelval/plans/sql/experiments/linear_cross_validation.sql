WITH examples AS (
    SELECT model, model = ('0x' || split_key[:8])::BIGINT % 5 AS is_test,
           [area_m2, frontage_m, road_width_m, district_code, price_per_m2_million] AS x
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS model FROM train_test_split))
SELECT model AS fold, train_count, test_count, mae, rmse, r2
FROM ($fitted_models)
WHERE test_count > 0
