WITH examples AS (
    SELECT district AS model, is_test,
           [plot.area_m2, plot.frontage_m, plot.road_width_m, plot.price_per_m2_million] AS x
    FROM clean_listings plot
    JOIN train_test_split USING (listing_id)
    SEMI JOIN districts USING (district))
SELECT model AS district, train_count, test_count, intercept, slopes[1] AS coef_area,
       slopes[2] AS coef_frontage, slopes[3] AS coef_road, mae, rmse, r2
FROM ($fitted_models)
WHERE train_count >= 20
