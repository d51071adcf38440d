WITH picked AS (
    SELECT file_id, record.row_no, has_property_type, list_transform(
        list_transform(
            ['property_type', 'area_m2', 'frontage_m', 'road_width_m', 'district', 'district_code',
             'price_million_vnd', 'price_per_m2_million'],
            lambda name: record.fields[list_position(header.fields, name)]),
        lambda cell: CASE WHEN cell NOT IN ($missing_markers) THEN cell END) AS c
    FROM file_column_check
    JOIN file_fields record USING (file_id)
    JOIN (SELECT * FROM file_fields WHERE row_no = 0) header USING (file_id)
    WHERE status = 'ok' AND record.row_no > 0)
SELECT file_id, row_no, has_property_type, c[1] AS property_type, c[2] AS area_m2,
       c[3] AS frontage_m, c[4] AS road_width_m, c[5] AS district, c[6] AS district_code,
       c[7] AS price_million_vnd, c[8] AS price_per_m2_million
FROM picked
