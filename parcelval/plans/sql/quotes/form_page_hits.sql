SELECT hit_id, session_id, ts, IF(url_path = '/linear/', 'linear', 'random_forest') AS model, given
FROM (SELECT DISTINCT * FROM page_hits) LEFT JOIN page_parameters USING (hit_id)
WHERE http_method != 'POST' AND url_path IN ('/linear/', '/analytics/')
