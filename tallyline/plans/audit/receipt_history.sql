WITH staged AS {{staged_rows}},
winners AS (
    SELECT stt, run_at, struct_pack(date, client_code, client_type, amount) AS billed
    FROM (SELECT DISTINCT stt, staged_at AS run_at FROM staged) JOIN staged USING (stt)
    WHERE staged_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY stt, run_at ORDER BY feed DESC, date DESC, seq DESC) = 1
), starts AS (
    SELECT * FROM winners
    QUALIFY billed IS DISTINCT FROM lag(billed) OVER (PARTITION BY stt ORDER BY run_at)
)
SELECT stt, (row_number() OVER receipt)::INT AS version_no, billed.*,
    run_at AS valid_from, lead(run_at) OVER receipt AS valid_to
FROM starts
WINDOW receipt AS (PARTITION BY stt ORDER BY run_at)
