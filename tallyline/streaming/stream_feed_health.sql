WITH placed AS (
    SELECT feed, rejection, zeroed,
        date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start
    FROM {{inspected_lines}}
)
SELECT feed, window_start, count(*) AS n_lines, count(rejection) AS n_rejected,
    count(*) FILTER (rejection IS NULL AND zeroed) AS n_zeroed, n_rejected / n_lines AS reject_rate
FROM placed
GROUP BY feed, window_start
