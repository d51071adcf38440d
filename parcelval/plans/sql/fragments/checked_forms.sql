-- The relation "forms" with defaults, typed sizes, district code and label, and its first error.
WITH filled AS (
    SELECT * REPLACE (coalesce(district, 'Cam Le') AS district), list_transform(
        [coalesce(area_m2, '100'), coalesce(frontage_m, '5'), coalesce(road_width_m, '7.5')],
        lambda cell: $number_in_cell) AS n
    FROM forms)
SELECT filled.* EXCLUDE (n) REPLACE (n[1] AS area_m2, n[2] AS frontage_m, n[3] AS road_width_m),
       district_code, coalesce(label, district) AS district_label,
       CASE WHEN list_count(n) < 3 THEN 'not_numeric'
            WHEN district_code IS NULL THEN 'unknown_district'
            WHEN model IS NULL THEN 'unknown_algorithm'
            WHEN n[1] <= 0 THEN 'area_not_positive'
            WHEN n[2] < 0 OR n[3] < 0 THEN 'negative_dimension' END AS error
FROM filled LEFT JOIN districts USING (district)
