SELECT count(*) AS row_count, count(*) - count(*) // 5 AS train_count, count(*) // 5 AS test_count,
       4 AS feature_count,
       ['area_m2', 'frontage_m', 'road_width_m', 'district_code'] AS feature_names,
       'Linear Regression' AS primary_algorithm
FROM clean_listings
