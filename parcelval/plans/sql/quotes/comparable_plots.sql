WITH scales AS (
    SELECT max(deviation) FILTER (column_name = 'area_m2') AS area_scale,
           max(deviation) FILTER (column_name = 'frontage_m') AS frontage_scale,
           max(deviation) FILTER (column_name = 'road_width_m') AS road_scale
    FROM train_moments),
nearest AS (
    SELECT request_id, listing_id, l.price_per_m2_million AS price,
           round(sqrt(pow((r.area_m2 - l.area_m2) / area_scale, 2)
                      + pow((r.frontage_m - l.frontage_m) / frontage_scale, 2)
                      + pow((r.road_width_m - l.road_width_m) / road_scale, 2)), 6) AS distance
    FROM checked_requests r JOIN clean_listings l USING (district), scales
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, listing_id DESC) <= 5)
SELECT request_id,
       coalesce(list(listing_id ORDER BY distance, listing_id DESC)
                FILTER (listing_id IS NOT NULL), []) AS listing_ids,
       max(distance) AS max_distance, min(price) AS low_unit_price, avg(price) AS mean_unit_price,
       max(price) AS high_unit_price, avg(price) * area_m2 AS price_million_vnd
FROM checked_requests LEFT JOIN nearest USING (request_id)
WHERE error IS NULL
GROUP BY request_id, area_m2
