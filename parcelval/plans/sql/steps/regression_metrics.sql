SELECT is_test, count(*) AS row_count, avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) ** 2) AS mse, sqrt(mse) AS rmse, 1 - mse / var_pop(actual) AS r2
FROM linear_score
GROUP BY is_test
