SELECT feed, batch_id, min(received_at) AS received_at, count(*) AS n_lines,
    count(*) FILTER (rejection = 'incomplete') AS n_incomplete,
    count(*) FILTER (rejection = 'bad_date') AS n_bad_date,
    count(*) FILTER (rejection IS NULL) AS n_kept,
    count(*) FILTER (rejection IS NULL AND zeroed) AS n_zeroed,
    count(*) FILTER (rejection IS NULL AND client_type NOT IN ('C', 'V')) AS n_unknown_type,
    (n_lines - n_kept) / n_lines AS reject_rate
FROM {{inspected_lines}}
GROUP BY feed, batch_id
