WITH cells AS (
    SELECT feed, unnest(['stt', 'date', 'client_code', 'client_type', 'amount']) AS field,
        unnest([stt, date, client_code, client_type, amount]) AS sent
    FROM {{raw_lines}}
), counted AS (
    SELECT feed, field, if(sent IN {{missing_markers}}, NULL, sent) AS text, count(*) AS n
    FROM cells
    GROUP BY ALL
), expected AS (
    SELECT feed, unnest(['stt', 'date', 'client_code', 'client_type', 'amount']) AS field
    FROM (VALUES (1), (2)) feeds(feed)
)
SELECT feed, field,
    coalesce(sum(n), 0)::BIGINT AS n_lines,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_missing,
    coalesce(sum(n) FILTER (regexp_matches(text, '^[\pZ\t-\r\x{85}]|[\pZ\t-\r\x{85}]$')), 0)::BIGINT
        AS n_padded,
    count(text) AS n_distinct,
    max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM expected LEFT JOIN counted USING (feed, field)
GROUP BY feed, field
