SELECT district, label IS NOT NULL AS known, coalesce(label, district) AS label,
       count(*) AS listing_count,
       round_even(round(avg(price_per_m2_million) * 1e9) / 1e7, 0) / 100 AS avg_price,
       round_even(round(avg(area_m2) * 1e9) / 1e7, 0) / 100 AS avg_area
FROM clean_listings LEFT JOIN districts USING (district)
GROUP BY ALL
