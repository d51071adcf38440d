SELECT district_code, district, districts.label, coalesce(listing_count, 0) AS listing_count,
       coalesce(avg_price, 0) AS avg_price, coalesce(avg_area, 0) AS avg_area
FROM districts LEFT JOIN district_name_stats USING (district)
