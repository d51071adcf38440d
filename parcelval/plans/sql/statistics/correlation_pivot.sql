WITH lines AS (SELECT y AS label, list(v ORDER BY position) AS v FROM correlation_matrix GROUP BY y)
SELECT measure, label, v[1] AS area_m2, v[2] AS frontage_m, v[3] AS road_width_m,
       v[4] AS district_code, v[5] AS price_per_m2_million
FROM lines JOIN (SELECT DISTINCT measure, label FROM measure_values) USING (label)
