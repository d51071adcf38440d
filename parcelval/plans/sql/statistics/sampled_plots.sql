SELECT CAST(row_number() OVER (ORDER BY md5('sample:42:' || listing_id), listing_id) AS INTEGER)
           AS position, *
FROM upper_tail_filter
QUALIFY position <= 350
