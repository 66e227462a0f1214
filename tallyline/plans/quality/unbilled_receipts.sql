SELECT stt,
    count(*) FILTER (feed = 1) AS base_lines,
    count(*) FILTER (feed = 2) AS override_lines,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM {{inspected_lines}}
WHERE NOT list_contains(missing_fields, 'stt')
  AND stt NOT IN (SELECT stt FROM {{staged_rows}} UNION ALL SELECT stt FROM receipt_ledger)
GROUP BY stt
HAVING count(rejection) = count(*)
