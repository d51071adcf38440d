WITH scaled AS (
    SELECT listing_id, list((value - mean) / deviation ORDER BY place) AS z
    FROM measure_values JOIN train_moments ON measure = column_name
    GROUP BY listing_id)
SELECT listing_id, is_test, 1e0 AS bias, z[1] AS z_area, z[2] AS z_frontage, z[3] AS z_road,
       z[4] AS z_district, z[5] AS z_label
FROM scaled JOIN train_test_split USING (listing_id)
