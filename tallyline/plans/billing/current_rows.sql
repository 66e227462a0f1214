-- Each receipt's current row within each staging table.
SELECT * FROM {{staged_rows}}
QUALIFY row_number() OVER (PARTITION BY feed, stt ORDER BY date DESC, seq DESC) = 1
