SELECT position, listing_id, printf('%.2f', area_m2)::DOUBLE AS x,
       printf('%.2f', price_per_m2_million)::DOUBLE AS y
FROM sampled_plots
