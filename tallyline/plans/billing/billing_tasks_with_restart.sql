WITH kept AS {{kept_lines}}, report AS {{preview_billing}}
SELECT 'stt1_rows' AS metric, count(*) AS value FROM kept WHERE feed = 1
UNION ALL SELECT 'stt2_rows', count(*) FROM kept WHERE feed = 2
UNION ALL SELECT 'merged_rows', count(DISTINCT stt) FROM kept
UNION ALL SELECT 'report_rows', count(*) FROM report
UNION ALL SELECT 'report_count', coalesce(sum(stt_count), 0)::BIGINT FROM report
UNION ALL SELECT 'report_debit', coalesce(sum(debit), 0)::BIGINT FROM report
UNION ALL SELECT 'report_credit', coalesce(sum(credit), 0)::BIGINT FROM report
