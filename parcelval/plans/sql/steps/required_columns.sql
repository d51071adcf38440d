SELECT listing_id, area_m2, frontage_m, road_width_m, district, district_code,
       price_million_vnd, price_per_m2_million
FROM listings
