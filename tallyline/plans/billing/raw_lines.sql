-- The lines of both feeds as sent.
SELECT 1 AS feed, * RENAME (number AS stt) FROM base_feed
UNION ALL BY NAME
SELECT 2 AS feed, * FROM override_feed
