SELECT seller_id, count(*) AS listing_count, sum(plot.area_m2) AS total_area,
       sum(actual_total) AS asked_million, sum(greatest(predicted_total, 0)) AS value_million,
       asked_million / nullif(value_million, 0) AS ask_to_value
FROM linear_score JOIN clean_listings plot USING (listing_id) JOIN listings USING (listing_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
