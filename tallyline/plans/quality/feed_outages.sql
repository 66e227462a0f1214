WITH lines AS {{raw_lines}}, gaps AS (
    SELECT feed,
        lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from,
        received_at AS resumed_at
    FROM lines
    UNION ALL
    SELECT feed, max(received_at), NULL
    FROM (VALUES (1), (2)) AS feeds (feed) LEFT JOIN lines USING (feed)
    GROUP BY feed
), bounded AS (
    SELECT *,
        coalesce(silent_from, (SELECT min(received_at) FROM lines)) AS gap_start,
        coalesce(resumed_at, (SELECT max(received_at) FROM lines)) AS gap_end
    FROM gaps
)
SELECT feed, silent_from, resumed_at, date_sub('second', gap_start, gap_end) AS gap_seconds
FROM bounded
WHERE gap_end > gap_start + INTERVAL 12 HOURS
