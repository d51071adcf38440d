WITH plots AS (SELECT * FROM clean_listings SEMI JOIN upper_tail_filter USING (listing_id)),
members (district_code, district, x, y) AS (
    SELECT districts.district_code, district, area_m2, price_per_m2_million
    FROM districts LEFT JOIN plots USING (district)
    UNION ALL SELECT 0, 'all', area_m2, price_per_m2_million FROM plots)
SELECT district_code, district, count(x) AS row_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       min(x) AS min_area, max(x) AS max_area
FROM members
GROUP BY ALL
