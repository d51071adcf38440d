WITH supply AS (
    SELECT district, count(listing_id) AS listing_count, avg(area_m2) AS avg_listed_area
    FROM districts LEFT JOIN clean_listings USING (district)
    GROUP BY district),
demand AS (
    SELECT district, count(request_id) AS request_count, count(DISTINCT session_id) AS session_count,
           avg(area_m2) AS avg_requested_area
    FROM districts LEFT JOIN (SELECT * FROM checked_requests WHERE error IS NULL) USING (district)
    GROUP BY district)
SELECT *, request_count / nullif(listing_count, 0) AS requests_per_listing
FROM supply JOIN demand USING (district)
