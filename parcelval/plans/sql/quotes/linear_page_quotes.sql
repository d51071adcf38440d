SELECT hit_id, session_id, district_label, error, $quoted_prices
FROM (
    SELECT *, CASE WHEN error IS NULL THEN greatest($linear_prediction, 0) END AS unit
    FROM checked_page_requests WHERE model = 'linear')
