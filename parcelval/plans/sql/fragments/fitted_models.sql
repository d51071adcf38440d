-- A linear model for each "model" of the relation "examples" (model, is_test, x), where x lists
-- the features, area first, and ends in the unit price.
WITH RECURSIVE by_column AS (
    SELECT model, i, count(*) AS train_count,
           CASE WHEN min(x[i]) = max(x[i]) THEN min(x[i]) ELSE avg(x[i]) END AS mean,
           CASE WHEN min(x[i]) = max(x[i]) THEN 1 ELSE stddev_pop(x[i]) END AS deviation
    FROM (SELECT *, generate_subscripts(x, 1) AS i FROM examples WHERE NOT is_test)
    GROUP BY model, i),
scaling AS (
    SELECT model, train_count, list(mean ORDER BY i) AS means, list(deviation ORDER BY i) AS spreads
    FROM by_column GROUP BY ALL),
vectors AS (
    SELECT *, [1e0] || list_transform(x, lambda value, i: (value - means[i]) / spreads[i]) AS z
    FROM examples JOIN scaling USING (model)),
path AS (
    SELECT model, 0 AS steps, 3e-3 AS learning_rate, products,
           list_transform(products, lambda line, i: IF(i = len(line), -1e0, 0e0)) AS w
    FROM ($mean_products) WHERE NOT is_test
    UNION ALL
    SELECT * REPLACE (steps + 1 AS steps, $next_weights AS w) FROM path WHERE steps < 3000),
solved AS (
    SELECT model, train_count, w, means,
           list_transform(w[2:-2], lambda weight, i: weight * spreads[-1] / spreads[i]) AS slopes
    FROM path JOIN scaling USING (model) WHERE steps = 3000),
models AS (SELECT *, means[-1] - list_dot_product(slopes, means[:-2]) AS intercept FROM solved),
totals AS (
    SELECT model, x[-1] * x[1] AS actual_total,
           (intercept + list_dot_product(slopes, x[:-2])) * x[1] AS predicted_total
    FROM examples JOIN models USING (model) WHERE is_test)
SELECT model, train_count, count(actual_total) AS test_count, w, intercept, slopes,
       $total_price_errors
FROM models LEFT JOIN totals USING (model)
GROUP BY ALL
