-- The records of every file as lists of values; the header is record 0.
WITH records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
    FROM (
        SELECT file_id, list_filter(
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
            lambda line: line != chr(13)) AS lines
        FROM listing_files))
SELECT file_id, row_no, list_transform(
    regexp_extract_all(',' || regexp_replace(line, '\r\z', ''), ',((?:"[^"]*"|[^",])*)', 1),
    lambda field: IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM records
