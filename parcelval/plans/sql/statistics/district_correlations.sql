WITH sizes AS (
    SELECT district, price_per_m2_million AS price,
           unnest(['area_m2', 'frontage_m', 'road_width_m']) AS feature,
           unnest([area_m2, frontage_m, road_width_m]) AS size
    FROM districts LEFT JOIN clean_listings USING (district))
SELECT district, feature, count(price) AS row_count,
       CASE WHEN isfinite(corr(size, price)) THEN round(corr(size, price), 3) + 0
            ELSE 0 END AS correlation
FROM sizes
GROUP BY ALL
