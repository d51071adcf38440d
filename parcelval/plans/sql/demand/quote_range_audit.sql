WITH train AS (SELECT * FROM train_test_split WHERE NOT is_test),
flagged AS (
    SELECT district, model, $linear_prediction < 0 AS negative,
           area_m2 NOT BETWEEN (SELECT min(area_m2) FROM train)
               AND (SELECT max(area_m2) FROM train) AS area,
           frontage_m NOT BETWEEN (SELECT min(frontage_m) FROM train)
               AND (SELECT max(frontage_m) FROM train) AS frontage,
           road_width_m NOT BETWEEN (SELECT min(road_width_m) FROM train)
               AND (SELECT max(road_width_m) FROM train) AS road
    FROM checked_requests WHERE error IS NULL)
SELECT district, model, count(*) AS request_count, count(*) FILTER (area) AS area_outside,
       count(*) FILTER (frontage) AS frontage_outside, count(*) FILTER (road) AS road_outside,
       count(*) FILTER (area OR frontage OR road) AS any_outside,
       CASE WHEN model = 'linear' THEN count(*) FILTER (negative) END AS floored
FROM flagged
GROUP BY district, model
