SELECT * FROM {{merge_by_priority}}
WHERE client_code = 'KR0000417' AND client_type = 'C' AND date BETWEEN '2024-03-01' AND '2024-03-15'
