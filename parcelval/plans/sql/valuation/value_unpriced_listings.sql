WITH unpriced AS (
    SELECT listing_id, district, area_m2, frontage_m, road_width_m, districts.district_code
    FROM coerce_numeric JOIN districts USING (district)
    WHERE price_million_vnd IS NULL AND price_per_m2_million IS NULL
      AND area_m2 > 0 AND frontage_m >= 0 AND road_width_m >= 0)
SELECT listing_id, district, $quoted_prices
FROM (SELECT *, greatest($linear_prediction, 0) AS unit FROM unpriced)
