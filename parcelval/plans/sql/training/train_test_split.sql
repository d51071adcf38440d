SELECT listing_id, md5('split:42:' || listing_id) AS split_key,
       row_number() OVER (ORDER BY split_key, listing_id) <= count(*) OVER () // 5 AS is_test,
       area_m2, frontage_m, road_width_m, district_code, price_per_m2_million
FROM clean_listings
