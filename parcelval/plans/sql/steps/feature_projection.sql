SELECT listing_id, area_m2, frontage_m, road_width_m, district_code, price_per_m2_million
FROM clean_listings
