WITH best AS {{current_lines}},
receipts AS (SELECT * FROM best WHERE feed = 2 OR stt NOT IN (SELECT stt FROM best WHERE feed = 2))
SELECT * FROM {{summary_of_receipts}}
