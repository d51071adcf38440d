WITH faults AS (
    SELECT listing_id, CASE
        WHEN property_type IS DISTINCT FROM 'land' THEN ['not_land', 'property_type']
        WHEN area_m2 IS NULL THEN ['missing_value', 'area_m2']
        WHEN frontage_m IS NULL THEN ['missing_value', 'frontage_m']
        WHEN road_width_m IS NULL THEN ['missing_value', 'road_width_m']
        WHEN district IS NULL THEN ['missing_value', 'district']
        WHEN district_code IS NULL THEN ['missing_value', 'district_code']
        WHEN price_million_vnd IS NULL THEN ['missing_value', 'price_million_vnd']
        WHEN price_per_m2_million IS NULL THEN ['missing_value', 'price_per_m2_million']
        WHEN area_m2 NOT BETWEEN 20 AND 5000 THEN ['out_of_range', 'area_m2']
        WHEN frontage_m NOT BETWEEN 0 AND 100 THEN ['out_of_range', 'frontage_m']
        WHEN road_width_m NOT BETWEEN 0 AND 100 THEN ['out_of_range', 'road_width_m']
        WHEN district_code NOT BETWEEN 1 AND 7 THEN ['out_of_range', 'district_code']
        WHEN price_million_vnd NOT BETWEEN 100 AND 200000 THEN ['out_of_range', 'price_million_vnd']
        ELSE ['price_outlier', 'price_per_m2_million'] END AS fault
    FROM parse_listings ANTI JOIN clean_listings USING (listing_id))
SELECT listing_id, fault[1] AS reason, fault[2] AS column_name FROM faults
