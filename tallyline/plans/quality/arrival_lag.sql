WITH versions AS (
    SELECT feed, (min(received_at)::DATE - date)::INT AS lag_days
    FROM {{kept_lines}}
    GROUP BY feed, stt, date, client_code, client_type, amount
), shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share FROM versions
)
SELECT feed, lag_days, count(*) AS n_versions, max(share) AS cumulative_share
FROM shares
GROUP BY ALL
