SELECT listing_id, printf('%.1f', area_m2)::DOUBLE AS area_m2,
       printf('%.1f', frontage_m)::DOUBLE + 0 AS frontage_m,
       printf('%.1f', road_width_m)::DOUBLE + 0 AS road_width_m,
       printf('%.2f', price_per_m2_million)::DOUBLE AS price_per_m2_million,
       round_even(round(price_per_m2_million * 1e9) / 1e7, 0) / 100 AS price_as_mean
FROM clean_listings
