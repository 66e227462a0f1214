WITH receipts AS (
    SELECT *,
        old_date = new_date AND old_client_code = new_client_code
            AND old_client_type = new_client_type AND old_amount = new_amount AS same
    FROM {{feed_pairs}}
)
SELECT coalesce(new_date, old_date) AS date,
    count(*) FILTER (new_date IS NULL) AS base_only,
    count(*) FILTER (old_date IS NULL) AS override_only,
    count(*) FILTER (same) AS confirmed,
    count(*) FILTER (NOT same) AS changed,
    count(*) FILTER (new_date < old_date) AS back_dated
FROM receipts
GROUP BY ALL
