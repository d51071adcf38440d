SELECT request_id, district, district_label FROM checked_requests
