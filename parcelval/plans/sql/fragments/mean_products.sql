-- For the relation "vectors" (model, is_test, z), the mean of z[i] * z[j] as a list of lists.
WITH firsts AS (SELECT *, generate_subscripts(z, 1) AS i FROM vectors),
pairs AS (SELECT *, generate_subscripts(z, 1) AS j FROM firsts),
means AS (SELECT model, is_test, i, j, avg(z[i] * z[j]) AS product FROM pairs GROUP BY ALL),
lines AS (SELECT model, is_test, i, list(product ORDER BY j) AS line FROM means GROUP BY ALL)
SELECT model, is_test, list(line ORDER BY i) AS products FROM lines GROUP BY ALL
