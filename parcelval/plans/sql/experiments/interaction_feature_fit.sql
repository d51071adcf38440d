WITH examples (model, is_test, x) AS (
    SELECT 'base', is_test, [area_m2, frontage_m, road_width_m, district_code, price_per_m2_million]
    FROM train_test_split
    UNION ALL
    SELECT 'with_product', is_test,
           [area_m2, frontage_m, road_width_m, district_code, area_m2 * frontage_m,
            price_per_m2_million]
    FROM train_test_split)
SELECT model AS variant, w[2] AS w_area, w[3] AS w_frontage, w[4] AS w_road, w[5] AS w_district,
       w[:-2][6] AS w_product, rmse, r2
FROM ($fitted_models)
