SELECT listing_id, coalesce(nullif(reason, 'price_outlier'), 'accepted') AS status,
       parse_listings.* EXCLUDE (listing_id, property_type)
FROM parse_listings LEFT JOIN listing_rejects USING (listing_id)
