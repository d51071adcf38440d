SELECT quote.session_id,
       CAST(row_number() OVER (PARTITION BY quote.session_id ORDER BY quote.ts DESC, request_id DESC)
            AS INTEGER) AS position,
       request_id, printf('%.1f', area_m2)::DOUBLE AS area_m2,
       printf('%.1f', frontage_m)::DOUBLE + 0 AS frontage_m,
       printf('%.1f', road_width_m)::DOUBLE + 0 AS road_width_m,
       district_label AS district, 'Linear Regression' AS algorithm,
       printf('%.2f', price_billion_vnd)::DOUBLE AS price_billion_vnd
FROM linear_quotes quote JOIN checked_requests USING (request_id)
QUALIFY position <= 8
