SELECT district, listing_count FROM district_name_stats
