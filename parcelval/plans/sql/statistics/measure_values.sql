SELECT listing_id, unnest([1, 2, 3, 4, 5]) AS place,
       unnest(['area_m2', 'frontage_m', 'road_width_m', 'district_code', 'price_per_m2_million'])
           AS measure,
       unnest(['Diện tích', 'Mặt tiền', 'Đường', 'Khu vực', 'Đơn giá']) AS label,
       unnest([area_m2, frontage_m, road_width_m, district_code, price_per_m2_million]) AS value
FROM clean_listings
