SELECT date_trunc('hour', ts) AS hour_start, coalesce(error, model) AS outcome,
       count(*) AS request_count
FROM checked_requests
GROUP BY ALL
