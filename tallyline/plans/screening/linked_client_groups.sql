WITH RECURSIVE moves AS (
    SELECT old_client_code AS a, new_client_code AS b
    FROM {{feed_pairs}}
    WHERE old_client_code <> new_client_code
), links AS (
    SELECT a, b FROM moves UNION SELECT b, a FROM moves
), reached(client_code, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = client_code WHERE b > origin
), members AS (
    SELECT client_code, min(origin) AS group_code FROM reached GROUP BY client_code
), moved AS (
    SELECT group_code, count(*) AS moved_receipts
    FROM moves JOIN members ON a = client_code
    GROUP BY group_code
)
SELECT client_code, group_code,
    count(*) OVER (PARTITION BY group_code) AS group_size,
    moved_receipts
FROM members JOIN moved USING (group_code)
