SELECT listing_id, district, md5('split:42:' || listing_id) < '333333333333' AS is_test
FROM clean_listings
