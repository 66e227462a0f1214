WITH sent_names AS (
    SELECT file_id,
        ['stt', 'date', 'client_code', 'client_type', 'amount'] AS required,
        list_transform(coalesce(fields, []), lambda name: replace(
            lower(regexp_replace(name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')), ' ', '_'
        )) AS names
    FROM feed_files
    LEFT JOIN (SELECT file_id, fields FROM {{csv_records}} WHERE record_no = 0) USING (file_id)
), headers AS (
    SELECT file_id, required,
        list_transform(names, lambda name:
            if(name = 'number' AND NOT list_contains(names, 'stt'), 'stt', name)) AS header_names
    FROM sent_names
)
SELECT file_id, header_names,
    list_filter(required, lambda name: NOT list_contains(header_names, name)) AS missing_names,
    list_filter(header_names, lambda name: NOT list_contains(required, name)) AS extra_names,
    list_has_all(header_names, required) AS accepted
FROM headers
