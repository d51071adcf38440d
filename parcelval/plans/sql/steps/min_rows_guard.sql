SELECT count(*) AS row_count, 20 AS min_rows FROM clean_listings
