-- The cleaning rules, applied to a relation `sent` that has the five fields as text.
WITH numbers AS (
    SELECT *,
        regexp_extract(
            amount, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS digits
    FROM sent
), parsed AS (
    SELECT * EXCLUDE (digits),
        list_filter([
            if(coalesce(stt, '') IN {{missing_markers}}, 'stt', NULL),
            if(coalesce(date, '') IN {{missing_markers}}, 'date', NULL),
            if(coalesce(client_code, '') IN {{missing_markers}}, 'client_code', NULL),
            if(coalesce(client_type, '') IN {{missing_markers}}, 'client_type', NULL),
            if(coalesce(amount, '') IN {{missing_markers}}, 'amount', NULL)
        ], lambda field: field IS NOT NULL) AS missing_fields,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND left(date, 4) BETWEEN '1678' AND '2261'
             THEN try_cast(date AS TIMESTAMP) END AS billed_at,
        CASE WHEN abs(try_cast(digits AS DOUBLE)) < 4e-7 THEN 0
             ELSE try_cast(digits AS DECIMAL(28, 6)) END AS readable_amount
    FROM numbers
)
SELECT * EXCLUDE (stt, date, client_code, client_type, amount, readable_amount),
    struct_pack(stt, date, client_code, client_type, amount) AS raw,
    regexp_replace(stt, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS stt,
    billed_at::DATE AS date,
    regexp_replace(client_code, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS client_code,
    upper(regexp_replace(client_type, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
        AS client_type,
    coalesce(readable_amount, 0)::DECIMAL(28, 6) AS amount,
    readable_amount IS NULL AS zeroed,
    CASE WHEN len(missing_fields) > 0 THEN 'incomplete'
         WHEN billed_at IS NULL THEN 'bad_date' END AS rejection
FROM parsed
