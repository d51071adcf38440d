SELECT district, avg_area FROM district_name_stats
