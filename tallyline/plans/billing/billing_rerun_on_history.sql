WITH staging AS (
    SELECT feed, stt, date, client_code, client_type, amount, 0 AS run, seq FROM {{staged_rows}}
    UNION ALL
    SELECT feed, stt, date, client_code, client_type, amount, 1, line_id FROM {{kept_lines}}
), receipts AS (
    SELECT * FROM staging
    QUALIFY row_number() OVER (
        PARTITION BY stt ORDER BY feed DESC, date DESC, run DESC, seq DESC) = 1
)
SELECT * FROM {{summary_of_receipts}}
