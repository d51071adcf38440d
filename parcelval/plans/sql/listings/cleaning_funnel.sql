WITH stages (stage_no, stage, kept) AS (
    SELECT 0, 'raw', count(*) FROM listings
    UNION ALL SELECT 1, 'land', count(*) FROM coerce_numeric
    UNION ALL SELECT 2, 'complete', count(*) FROM drop_incomplete
    UNION ALL SELECT 3, 'in_range', count(*) FROM range_filter
    UNION ALL SELECT 4, 'trimmed', count(*) FROM clean_listings)
SELECT *, lag(kept, 1, kept) OVER (ORDER BY stage_no) - kept AS dropped, kept >= 20 AS enough
FROM stages
