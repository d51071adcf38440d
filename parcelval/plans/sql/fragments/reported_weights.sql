CASE WHEN abs(w[1]) < 1e-6 THEN 0 ELSE w[1] END AS w_intercept,
CASE WHEN abs(w[2]) < 1e-6 THEN 0 ELSE w[2] END AS w_area,
CASE WHEN abs(w[3]) < 1e-6 THEN 0 ELSE w[3] END AS w_frontage,
CASE WHEN abs(w[4]) < 1e-6 THEN 0 ELSE w[4] END AS w_road,
CASE WHEN abs(w[5]) < 1e-6 THEN 0 ELSE w[5] END AS w_district
