unit AS price_per_m2_million, unit * area_m2 AS price_million_vnd,
unit * area_m2 / 1000 AS price_billion_vnd
