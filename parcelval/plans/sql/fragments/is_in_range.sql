district IS NOT NULL AND price_per_m2_million IS NOT NULL
AND area_m2 BETWEEN 20 AND 5000 AND frontage_m BETWEEN 0 AND 100 AND road_width_m BETWEEN 0 AND 100
AND district_code BETWEEN 1 AND 7 AND price_million_vnd BETWEEN 100 AND 200000
