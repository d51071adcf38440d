SELECT measure AS column_name, count(*) AS row_count, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
FROM measure_values JOIN train_test_split USING (listing_id)
WHERE NOT is_test
GROUP BY measure
