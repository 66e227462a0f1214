WITH published AS (
    WITH receipts AS (
        SELECT * FROM {{staged_rows}}
        WHERE staged_at < '2024-03-01'
        QUALIFY row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, seq DESC) = 1
    )
    SELECT * FROM {{summary_of_receipts}}
), rebuilt AS (
    WITH receipts AS {{merge_by_priority}}
    SELECT * FROM {{summary_of_receipts}}
)
SELECT date, count(*) AS n_clients,
    sum(coalesce(r.stt_count, 0) - coalesce(p.stt_count, 0))::BIGINT AS stt_count_change,
    sum(coalesce(r.debit, 0) - coalesce(p.debit, 0))::BIGINT AS debit_change,
    sum(coalesce(r.credit, 0) - coalesce(p.credit, 0))::BIGINT AS credit_change
FROM published p
FULL JOIN rebuilt r USING (date, client_code)
WHERE date < '2024-03-01'
    AND [p.stt_count, p.debit, p.credit] IS DISTINCT FROM [r.stt_count, r.debit, r.credit]
GROUP BY date
