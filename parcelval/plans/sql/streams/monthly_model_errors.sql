SELECT * EXCLUDE (mse, r2)
FROM (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, district, count(*) AS listing_count,
           avg(actual) AS avg_actual, avg(predicted) AS avg_predicted, $total_price_errors
    FROM linear_score JOIN listings USING (listing_id) SEMI JOIN districts USING (district)
    WHERE posted_at IS NOT NULL
    GROUP BY ALL)
