SELECT feed, line_id, rejection AS reason, missing_fields, raw.*
FROM {{inspected_lines}}
WHERE rejection IS NOT NULL
