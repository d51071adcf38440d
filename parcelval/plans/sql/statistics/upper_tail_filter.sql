SELECT listing_id, area_m2, price_per_m2_million
FROM clean_listings
WHERE area_m2 <= (SELECT quantile_cont(area_m2, 0.98) FROM clean_listings)
  AND price_per_m2_million <= (SELECT quantile_cont(price_per_m2_million, 0.98) FROM clean_listings)
