WITH best AS {{current_lines}},
dropped AS (
    SELECT stt, count(*) AS dropped_lines, max(line_id) AS last_line_id,
        arg_max_null(raw.amount, line_id) AS offered_amount
    FROM {{inspected_lines}}
    WHERE feed = 2 AND rejection IS NOT NULL AND NOT list_contains(missing_fields, 'stt')
    GROUP BY stt
)
SELECT dropped.*, date, client_code, client_type, amount
FROM dropped JOIN best USING (stt)
WHERE feed = 1 AND stt NOT IN (SELECT stt FROM best WHERE feed = 2)
