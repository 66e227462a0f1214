SELECT *,
    list_filter([
        if(old_date <> new_date, 'date', NULL),
        if(old_client_code <> new_client_code, 'client_code', NULL),
        if(old_client_type <> new_client_type, 'client_type', NULL),
        if(old_amount <> new_amount, 'amount', NULL)
    ], lambda field: field IS NOT NULL) AS changed_fields,
    if(new_client_type = 'C', new_amount, 0)::DECIMAL(38, 6)
        - if(old_client_type = 'C', old_amount, 0) AS debit_change,
    if(new_client_type = 'V', new_amount, 0)::DECIMAL(38, 6)
        - if(old_client_type = 'V', old_amount, 0) AS credit_change
FROM {{feed_pairs}}
WHERE old_date IS NOT NULL AND new_date IS NOT NULL
