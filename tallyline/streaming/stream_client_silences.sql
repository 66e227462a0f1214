WITH arrivals AS (
    SELECT client_code, received_at, count(*) AS n FROM {{kept_lines}} WHERE feed = 1 GROUP BY ALL
)
SELECT client_code, received_at AS silent_from, lead(received_at) OVER client AS resumed_at,
    (sum(n) OVER client)::BIGINT AS lines_before
FROM arrivals
WINDOW client AS (PARTITION BY client_code ORDER BY received_at)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > silent_from + INTERVAL 72 HOUR
