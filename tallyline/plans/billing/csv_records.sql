-- The records of the archived files as lists of unquoted fields. The header is record 0.
WITH files AS (
    SELECT file_id, feed,
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM feed_files
), tokens AS (
    SELECT file_id, feed, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM files
), fields AS (
    SELECT file_id, feed, n, token,
        regexp_replace(token, '(?:,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
)
SELECT file_id, feed,
    row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    list(
        if(starts_with(field, '"'),
           replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
           field)
        ORDER BY n) AS fields
FROM fields
GROUP BY file_id, feed, line
HAVING NOT regexp_full_match(string_agg(token, '' ORDER BY n), '[ \t]*\r?\n')
