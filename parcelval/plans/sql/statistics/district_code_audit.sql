SELECT district, own.district_code, known.district_code AS expected_code,
       CASE WHEN known.district_code IS NULL THEN 'unknown_name'
            WHEN known.district_code = own.district_code THEN 'match'
            ELSE 'mismatch' END AS status,
       count(*) AS listing_count
FROM clean_listings own LEFT JOIN districts known USING (district)
GROUP BY ALL
