-- Each receipt's current base row (old) beside its current override (new).
WITH current AS {{current_rows}}
SELECT stt,
    b.date AS old_date, b.client_code AS old_client_code,
    b.client_type AS old_client_type, b.amount AS old_amount,
    o.date AS new_date, o.client_code AS new_client_code,
    o.client_type AS new_client_type, o.amount AS new_amount
FROM (SELECT * FROM current WHERE feed = 1) b
FULL JOIN (SELECT * FROM current WHERE feed = 2) o USING (stt)
