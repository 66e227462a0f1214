WITH lines AS (
    SELECT feed, batch_id, [stt, date, client_code, client_type, amount] AS content,
        batch_id > min(batch_id) OVER (
            PARTITION BY feed, stt, date, client_code, client_type, amount) AS seen
    FROM {{raw_lines}}
), deliveries AS (
    SELECT feed, batch_id, count(*) AS n_lines, count(*) FILTER (seen) AS n_seen,
        list(content ORDER BY content) AS contents
    FROM lines
    GROUP BY feed, batch_id
)
SELECT feed, batch_id, n_lines, n_seen,
    nullif(min(batch_id) OVER (PARTITION BY feed, contents), batch_id) AS copy_of
FROM deliveries
QUALIFY n_seen > 0
