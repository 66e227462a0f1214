WITH pairs AS (
    SELECT *,
        old_date = new_date AND old_client_code = new_client_code
            AND old_client_type = new_client_type AS stayed
    FROM {{feed_pairs}}
), base_cells AS (
    SELECT old_date AS date, old_client_code AS client_code, old_client_type AS client_type,
        sum(old_amount) AS total, sum(old_amount) FILTER (NOT stayed) AS moved
    FROM pairs
    GROUP BY ALL
), override_cells AS (
    SELECT new_date AS date, new_client_code AS client_code, new_client_type AS client_type,
        sum(new_amount) FILTER (NOT stayed) AS moved,
        sum(new_amount - old_amount) FILTER (stayed) AS difference,
        sum(new_amount) FILTER (old_date IS NULL) AS unmatched
    FROM pairs
    GROUP BY ALL
)
SELECT date, client_code, client_type,
    coalesce(b.total, 0) AS base_total,
    coalesce(b.moved, 0) AS moved_out,
    coalesce(o.moved, 0) AS moved_in,
    coalesce(o.difference, 0) AS repriced,
    coalesce(o.unmatched, 0) AS added,
    base_total - moved_out + moved_in + repriced + added AS final_total
FROM base_cells b FULL JOIN override_cells o USING (date, client_code, client_type)
WHERE client_type IN ('C', 'V')
