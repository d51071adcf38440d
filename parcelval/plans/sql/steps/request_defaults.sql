SELECT request_id, area_m2, frontage_m, road_width_m, district, model FROM checked_requests
