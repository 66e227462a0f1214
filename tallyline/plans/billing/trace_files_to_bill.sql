WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stt ORDER BY feed DESC, date DESC, file_id DESC, record_no DESC) = 1 AS wins
    FROM {{kept_records}}
)
SELECT file_id, files.feed,
    CASE WHEN header_names = [] THEN 'empty' WHEN accepted THEN 'read' ELSE 'missing_columns' END
        AS status,
    count(*) FILTER (wins) AS n_billed,
    count(*) FILTER (NOT wins) AS n_displaced,
    coalesce(sum(amount) FILTER (wins AND client_type = 'C'), 0)::DECIMAL(38, 6) AS debit,
    coalesce(sum(amount) FILTER (wins AND client_type = 'V'), 0)::DECIMAL(38, 6) AS credit
FROM feed_files AS files
JOIN {{check_file_headers}} USING (file_id)
LEFT JOIN ranked USING (file_id)
GROUP BY ALL
