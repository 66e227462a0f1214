SELECT stt, billed_at, client_code, client_type, amount,
    if(remark IN {{missing_markers}}, NULL, remark) AS remark, feed, line_id
FROM {{kept_lines}}
QUALIFY row_number() OVER (PARTITION BY stt ORDER BY billed_at DESC, feed DESC, line_id DESC) = 1
