-- In units of 1e-8, so that both medians are exact whole numbers.
WITH scaled AS (
    SELECT *, (amount * 1000000)::HUGEINT * 100 AS x
    FROM receipt_ledger
    WHERE client_type IN ('C', 'V')
), sorted AS (
    SELECT client_code, client_type, count(*) AS n, list(x ORDER BY x) AS xs
    FROM scaled
    GROUP BY ALL
    HAVING n >= 20
), medians AS (
    SELECT *, (xs[(n + 1) // 2] + xs[n // 2 + 1]) // 2 AS middle FROM sorted
), distances AS (
    SELECT *, list_sort(list_transform(xs, lambda x: abs(x - middle))) AS ds FROM medians
), spreads AS (
    SELECT client_code, client_type, middle, (ds[(n + 1) // 2] + ds[n // 2 + 1]) // 2 AS spread
    FROM distances
)
SELECT stt, date, client_code, client_type, amount,
    middle / 1e8 AS median_amount, spread / 1e8 AS mad, (x - middle) / spread AS score
FROM scaled JOIN spreads USING (client_code, client_type)
WHERE spread > 0 AND abs(x - middle) > 10 * spread
