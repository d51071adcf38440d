WITH counted AS (
    SELECT file_id, count(row_no) AS in_range_rows, min(p05) AS p05, min(p95) AS p95,
           count(*) FILTER (is_clean) AS clean_rows
    FROM file_column_check LEFT JOIN file_rows_in_range USING (file_id)
    WHERE status = 'ok'
    GROUP BY file_id)
SELECT file_id,
       CASE WHEN clean_rows >= 20 THEN 'usable'
            WHEN clean_rows < 20 THEN 'too_few_rows' ELSE status END AS status,
       in_range_rows, p05, p95, clean_rows
FROM file_column_check LEFT JOIN counted USING (file_id)
