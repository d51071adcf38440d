avg(abs(actual_total - predicted_total)) AS mae,
avg((actual_total - predicted_total) ** 2) AS mse,
sqrt(avg((actual_total - predicted_total) ** 2)) AS rmse,
CASE WHEN min(actual_total) = max(actual_total) THEN 0
     ELSE 1 - avg((actual_total - predicted_total) ** 2) / var_pop(actual_total) END AS r2
