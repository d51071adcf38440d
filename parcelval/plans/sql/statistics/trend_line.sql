WITH ends AS (
    SELECT regr_slope(price_per_m2_million, area_m2) AS slope,
           regr_intercept(price_per_m2_million, area_m2) AS intercept,
           unnest(['start', 'end']) AS point, unnest([min(area_m2), max(area_m2)]) AS area
    FROM sampled_plots
    HAVING min(area_m2) < max(area_m2))
SELECT point, printf('%.2f', area)::DOUBLE AS x,
       printf('%.2f', greatest(intercept + slope * area, 0))::DOUBLE AS y
FROM ends
