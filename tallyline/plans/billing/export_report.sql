SELECT row_number() OVER (ORDER BY date, client_code) AS row_no, * FROM {{billing_summary}}
