-- The data records of the accepted files, with their fields by name and missing ones null.
WITH named AS (
    SELECT file_id, record_no, feed,
        fields[list_position(header_names, 'stt')] AS stt,
        fields[list_position(header_names, 'date')] AS date,
        fields[list_position(header_names, 'client_code')] AS client_code,
        fields[list_position(header_names, 'client_type')] AS client_type,
        fields[list_position(header_names, 'amount')] AS amount,
        fields[list_position(header_names, 'remark')] AS remark
    FROM {{csv_records}}
    JOIN {{check_file_headers}} USING (file_id)
    WHERE accepted AND record_no > 0
)
SELECT file_id, record_no, feed,
    if(stt IN {{missing_markers}}, NULL, stt) AS stt,
    if(date IN {{missing_markers}}, NULL, date) AS date,
    if(client_code IN {{missing_markers}}, NULL, client_code) AS client_code,
    if(client_type IN {{missing_markers}}, NULL, client_type) AS client_type,
    if(amount IN {{missing_markers}}, NULL, amount) AS amount,
    if(remark IN {{missing_markers}}, NULL, remark) AS remark
FROM named
