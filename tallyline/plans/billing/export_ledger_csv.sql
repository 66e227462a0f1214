SELECT stt, date, client_code, client_type, amount FROM receipt_ledger
