WITH bounds AS (
    SELECT count(*) AS row_count,
           quantile_cont(price_per_m2_million, 0.05) AS p05,
           quantile_cont(price_per_m2_million, 0.95) AS p95
    FROM range_filter)
SELECT *,
       (SELECT count(*) FROM range_filter WHERE price_per_m2_million < p05) AS below,
       (SELECT count(*) FROM range_filter WHERE price_per_m2_million > p95) AS above
FROM bounds
