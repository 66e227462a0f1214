WITH receipts AS (
    SELECT * FROM {{kept_records}}
    QUALIFY row_number() OVER (
        PARTITION BY stt ORDER BY feed DESC, date DESC, file_id DESC, record_no DESC) = 1
)
SELECT * FROM {{summary_of_receipts}}
