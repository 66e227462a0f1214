WITH by_priority AS {{preview_billing}},
by_recency AS (
    WITH receipts AS (SELECT *, billed_at::DATE AS date FROM {{merge_by_recency}})
    SELECT * FROM {{summary_of_receipts}}
)
SELECT date, client_code,
    coalesce(p.stt_count, 0) AS priority_stt_count,
    coalesce(p.debit, 0) AS priority_debit,
    coalesce(p.credit, 0) AS priority_credit,
    coalesce(r.stt_count, 0) AS recency_stt_count,
    coalesce(r.debit, 0) AS recency_debit,
    coalesce(r.credit, 0) AS recency_credit
FROM by_priority p FULL JOIN by_recency r USING (date, client_code)
WHERE [p.stt_count, p.debit, p.credit] IS DISTINCT FROM [r.stt_count, r.debit, r.credit]
