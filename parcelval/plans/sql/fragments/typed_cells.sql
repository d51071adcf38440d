-- The relation "cells" with its district and six numbers typed.
SELECT * EXCLUDE (n) REPLACE (
    CASE WHEN district NOT IN ($missing_markers) THEN district END AS district,
    n[1] AS area_m2, n[2] AS frontage_m, n[3] AS road_width_m, n[4] AS district_code,
    n[5] AS price_million_vnd, n[6] AS price_per_m2_million)
FROM (
    SELECT *, list_transform(
        [area_m2, frontage_m, road_width_m, district_code, price_million_vnd, price_per_m2_million],
        lambda cell: $number_in_cell) AS n
    FROM cells)
