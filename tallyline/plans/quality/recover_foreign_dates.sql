WITH undated AS (
    SELECT *, regexp_replace(raw.date, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS written
    FROM {{inspected_lines}}
    WHERE rejection = 'bad_date'
), formats (shape, as_iso) AS (
    VALUES
        ('^(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', '\1'),
        ('^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
        ('^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1'),
        ('^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2')
), readings AS (
    SELECT *, try_cast(regexp_replace(written, shape, as_iso) AS DATE) AS day
    FROM undated
    JOIN formats ON regexp_full_match(written, shape)
)
SELECT feed, line_id, stt,
    first(day ORDER BY abs(received_at::DATE - day), day) AS date,
    client_code, client_type, amount,
    raw.date AS raw_date,
    count(DISTINCT day) > 1 AS ambiguous
FROM readings
WHERE year(day) BETWEEN 1678 AND 2261
GROUP BY ALL
