SELECT (a.place - 1) * 5 + b.place AS position, b.label AS x, a.label AS y,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN round(corr(a.value, b.value), 3) + 0
            ELSE 0 END AS v
FROM measure_values a JOIN measure_values b USING (listing_id)
GROUP BY ALL
