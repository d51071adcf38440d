SELECT required_columns.*
FROM required_columns JOIN listings USING (listing_id)
WHERE property_type = 'land'
