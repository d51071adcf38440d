WITH dated AS (
    SELECT plot.*, date_trunc('month', posted_at)::DATE AS posted_in
    FROM clean_listings plot JOIN listings USING (listing_id)),
examples AS (
    SELECT model, posted_in = model AS is_test,
           [area_m2, frontage_m, road_width_m, district_code, price_per_m2_million] AS x
    FROM dated JOIN (SELECT DISTINCT posted_in AS model FROM dated) ON posted_in <= model)
SELECT model AS month_start, train_count, test_count, mae, rmse, r2
FROM ($fitted_models)
WHERE train_count >= 20
