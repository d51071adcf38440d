SELECT district, avg_price FROM district_name_stats
