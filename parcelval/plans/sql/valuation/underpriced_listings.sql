SELECT district,
       CAST(row_number() OVER (PARTITION BY district ORDER BY 1 - actual / predicted DESC, listing_id)
            AS INTEGER) AS position,
       listing_id, actual, predicted, 1 - actual / predicted AS discount
FROM linear_score JOIN clean_listings USING (listing_id) SEMI JOIN districts USING (district)
WHERE predicted > 0 AND predicted > actual
QUALIFY position <= 20
