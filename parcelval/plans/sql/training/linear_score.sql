SELECT listing_id, is_test, price_per_m2_million AS actual, predicted,
       price_per_m2_million * area_m2 AS actual_total, predicted * area_m2 AS predicted_total
FROM (SELECT *, $linear_prediction AS predicted FROM train_test_split)
