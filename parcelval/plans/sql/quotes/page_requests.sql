SELECT * EXCLUDE (district_code, district_label) FROM checked_page_requests
