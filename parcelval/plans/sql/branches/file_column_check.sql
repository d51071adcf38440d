WITH shapes AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (row_no = 0), []) AS header,
           max(len(fields)) AS widest
    FROM listing_files LEFT JOIN file_fields USING (file_id)
    GROUP BY file_id),
compared AS (
    SELECT *, list_filter(
        ['area_m2', 'frontage_m', 'road_width_m', 'district', 'district_code', 'price_million_vnd',
         'price_per_m2_million'],
        lambda name: NOT list_contains(header, name)) AS absent
    FROM shapes)
SELECT file_id,
       CASE WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN widest > len(header) THEN 'malformed' ELSE 'ok' END AS status,
       nullif(array_to_string(absent, ', '), '') AS missing,
       list_contains(header, 'property_type') AS has_property_type
FROM compared
