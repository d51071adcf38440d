SELECT request_id, district, district_code FROM checked_requests
