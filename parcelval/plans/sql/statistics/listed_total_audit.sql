SELECT district, count(*) AS listing_count, sum(price_million_vnd) AS listed_total,
       sum(implied) AS implied_total,
       count(*) FILTER (abs(implied - price_million_vnd) > 1e-2 * implied) AS off_count
FROM (SELECT *, price_per_m2_million * area_m2 AS implied FROM clean_listings)
GROUP BY district
