WITH wanted AS (
    SELECT source_id, model_file_id AS file_id,
           unnest((SELECT list(district) FROM districts)) AS district
    FROM source_states WHERE model_file_id IS NOT NULL)
SELECT source_id, districts.district_code, file_id, label, count(row_no) AS listing_count,
       coalesce(round_even(round(avg(price_per_m2_million) * 1e9) / 1e7, 0) / 100, 0) AS avg_price,
       coalesce(round_even(round(avg(area_m2) * 1e9) / 1e7, 0) / 100, 0) AS avg_area
FROM wanted
JOIN districts USING (district)
LEFT JOIN (SELECT * FROM file_rows_in_range WHERE is_clean) USING (file_id, district)
GROUP BY ALL
