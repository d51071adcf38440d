WITH RECURSIVE path AS (
    SELECT trial_id, epochs AS remaining, learning_rate,
           [w_intercept, w_area, w_frontage, w_road, w_district, -1] AS w,
           (SELECT products FROM split_products) AS products,
           (SELECT test_products FROM split_products) AS test_products
    FROM descent_trials
    UNION ALL
    SELECT * REPLACE (remaining - 1 AS remaining, $next_weights AS w) FROM path WHERE remaining > 0)
SELECT trial_id, $reported_weights, $split_losses FROM path WHERE remaining <= 0
