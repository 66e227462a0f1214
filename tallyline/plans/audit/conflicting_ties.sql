WITH latest_day AS (
    SELECT * FROM {{staged_rows}} QUALIFY date = max(date) OVER (PARTITION BY feed, stt)
)
SELECT feed, stt, date,
    count(DISTINCT (client_code, client_type, amount)) AS n_variants,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    arg_max(amount, seq) AS chosen_amount,
    feed = 2 OR stt NOT IN (SELECT stt FROM staged_override) AS affects_billing
FROM latest_day
GROUP BY feed, stt, date
HAVING n_variants > 1
