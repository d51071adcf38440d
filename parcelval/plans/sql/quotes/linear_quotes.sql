SELECT request_id, session_id, ts, $quoted_prices
FROM (
    SELECT *, greatest($linear_prediction, 0) AS unit
    FROM checked_requests WHERE error IS NULL AND model = 'linear')
