SELECT listing_id, predicted, greatest(predicted, 0) AS price_per_m2_million,
       greatest(predicted_total, 0) AS price_million_vnd,
       greatest(predicted_total, 0) / 1000 AS price_billion_vnd
FROM linear_score
