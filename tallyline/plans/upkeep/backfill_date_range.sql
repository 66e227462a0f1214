WITH published AS (
    SELECT * FROM {{staged_rows}}
    WHERE staged_at < '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, seq DESC) = 1
), receipts AS (
    SELECT * FROM published WHERE date NOT BETWEEN '2024-02-15' AND '2024-02-29'
    UNION ALL BY NAME
    SELECT * FROM {{merge_by_priority}} WHERE date BETWEEN '2024-02-15' AND '2024-02-29'
)
SELECT * FROM {{summary_of_receipts}}
