-- The rows of both staging tables.
SELECT 1 AS feed, * FROM staged_base
UNION ALL
SELECT 2 AS feed, * FROM staged_override
