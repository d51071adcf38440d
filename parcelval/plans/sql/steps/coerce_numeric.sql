SELECT * EXCLUDE (property_type) FROM parse_listings WHERE property_type = 'land'
