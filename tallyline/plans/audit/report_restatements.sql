WITH moments AS (SELECT DISTINCT staged_at AS as_of FROM {{staged_rows}}),
reports AS {{summaries_at_moments}},
next_runs AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS run_at FROM moments),
old AS (SELECT * FROM reports JOIN next_runs USING (as_of) WHERE run_at IS NOT NULL),
new AS (SELECT * RENAME (as_of AS run_at) FROM reports)
SELECT run_at, date, client_code,
    CASE WHEN old.stt_count IS NULL THEN 'inserted'
         WHEN new.stt_count IS NULL THEN 'deleted'
         ELSE 'updated' END AS action,
    old.stt_count AS old_stt_count, old.debit AS old_debit, old.credit AS old_credit,
    new.stt_count AS new_stt_count, new.debit AS new_debit, new.credit AS new_credit
FROM old FULL JOIN new USING (run_at, date, client_code)
WHERE [old.stt_count, old.debit, old.credit] IS DISTINCT FROM [new.stt_count, new.debit, new.credit]
