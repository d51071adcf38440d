WITH cells AS (
    SELECT * FROM ingest_listing_files WHERE property_type = 'land' OR NOT has_property_type)
SELECT *, quantile_cont(price_per_m2_million, 0.05) OVER (PARTITION BY file_id) AS p05,
       quantile_cont(price_per_m2_million, 0.95) OVER (PARTITION BY file_id) AS p95,
       price_per_m2_million BETWEEN p05 AND p95 AS is_clean
FROM ($typed_cells)
WHERE $is_in_range
