WITH weights AS (
    SELECT unnest(['area_m2', 'frontage_m', 'road_width_m', 'district_code']) AS term,
           unnest(w[2:5]) AS weight
    FROM descent_path WHERE epoch = 2999),
unit_price AS (SELECT * FROM train_moments WHERE column_name = 'price_per_m2_million'),
slopes AS (
    SELECT term, weight, mean, weight * (SELECT deviation FROM unit_price) / deviation AS coefficient
    FROM weights JOIN train_moments ON term = column_name)
SELECT term, weight, coefficient FROM slopes
UNION ALL
SELECT 'intercept', 0, (SELECT mean FROM unit_price) - sum(coefficient * mean) FROM slopes
