WITH newest AS (
    SELECT * FROM {{kept_records}}
    QUALIFY row_number() OVER (
        PARTITION BY stt ORDER BY billed_at DESC, feed DESC, file_id DESC, record_no DESC) = 1
), layouts AS (
    SELECT file_id, header_names, list_sort(list_distinct(extra_names)) AS extra_names
    FROM {{check_file_headers}}
), markers AS (
    SELECT list(marker) AS missing FROM {{missing_markers}} AS listed (marker)
)
SELECT stt, billed_at, client_code, client_type, amount, feed, file_id, extra_names,
    list_transform(
        list_transform(extra_names, lambda name: fields[list_position(header_names, name)]),
        lambda sent: if(list_contains(missing, sent), NULL, sent)) AS extra_values
FROM newest
JOIN {{csv_records}} USING (file_id, feed, record_no)
JOIN layouts USING (file_id), markers
