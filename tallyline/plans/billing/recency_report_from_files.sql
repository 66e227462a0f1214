WITH receipts AS (
    SELECT * FROM {{kept_records}}
    QUALIFY row_number() OVER (
        PARTITION BY stt ORDER BY billed_at DESC, feed DESC, file_id DESC, record_no DESC) = 1
)
SELECT * FROM {{larger_side_report}}
