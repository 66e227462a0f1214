WITH moments AS (
    SELECT unnest(['2024-02-15 23:00:00', '2024-03-01 00:00:00', '2024-03-15 12:00:00'])::TIMESTAMP
        AS as_of
)
SELECT * FROM {{summaries_at_moments}}
