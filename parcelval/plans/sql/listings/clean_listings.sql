SELECT *
FROM range_filter
WHERE price_per_m2_million BETWEEN (SELECT p05 FROM trim_bounds) AND (SELECT p95 FROM trim_bounds)
