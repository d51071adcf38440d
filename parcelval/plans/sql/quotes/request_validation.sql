SELECT request_id, area_m2, frontage_m, road_width_m, district, district_code, district_label,
       model, error
FROM checked_requests
