WITH cells AS (
    SELECT listing_id, property_type, district, area_m2, frontage_m, road_width_m, district_code,
           price_million_vnd, price_per_m2_million
    FROM listings)
$typed_cells
