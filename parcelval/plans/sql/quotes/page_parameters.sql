-- A token is a whole or cut-off UTF-8 sequence of escapes, or else a single character.
WITH pieces AS (
    SELECT hit_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
    FROM (SELECT DISTINCT hit_id, string_split(url_query, '&') AS parts FROM page_hits)),
decoded AS (
    SELECT hit_id, place, list_transform(
        [split_part(piece, '=', 1), regexp_extract(piece, '(?s)=(.*)', 1)],
        lambda side: coalesce(array_to_string(list_transform(
            regexp_extract_all(replace(side, '+', ' '), '(?is)'
                || '(?:%F0%[9AB][0-9A-F]|%F[1-3]%[89AB][0-9A-F]|%F4%8[0-9A-F])(?:%[89AB][0-9A-F]){0,2}'
                || '|(?:%E0%[AB]|%E[1-9ABCEF]%[89AB]|%ED%[89])[0-9A-F](?:%[89AB][0-9A-F])?'
                || '|%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]|%[0-9A-F]{2}|.'),
            lambda token: IF(len(token) = 1, token, coalesce(TRY(url_decode(token)), chr(65533)))
        ), ''), '')) AS pair
    FROM pieces WHERE piece != '')
SELECT hit_id, map_from_entries(list((name, value))) AS given
FROM (SELECT hit_id, pair[1] AS name, arg_max(pair[2], place) AS value FROM decoded GROUP BY ALL)
GROUP BY hit_id
