WITH receipts AS {{merge_by_recency}}
SELECT * FROM {{larger_side_report}}
