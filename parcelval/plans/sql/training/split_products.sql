WITH vectors AS (
    SELECT 0 AS model, is_test, [bias, z_area, z_frontage, z_road, z_district, z_label] AS z
    FROM standardize)
SELECT any_value(products) FILTER (NOT is_test) AS products,
       any_value(products) FILTER (is_test) AS test_products
FROM ($mean_products)
