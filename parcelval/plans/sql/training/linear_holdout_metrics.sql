SELECT *, mae / 1e3 AS mae_billion, mse / 1e6 AS mse_billion2, rmse / 1e3 AS rmse_billion
FROM (
    SELECT 'Linear Regression' AS name, count(*) AS test_count, $total_price_errors
    FROM linear_score WHERE is_test)
