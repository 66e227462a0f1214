WITH lines AS {{inspected_lines}},
outcomes AS (
    SELECT feed, amount,
        CASE WHEN rejection IS NOT NULL THEN rejection
             WHEN row_number() OVER (
                 PARTITION BY feed, rejection, stt ORDER BY date DESC, line_id DESC) > 1
                 THEN 'superseded'
             WHEN feed = 1 AND stt IN (SELECT stt FROM lines WHERE feed = 2 AND rejection IS NULL)
                 THEN 'overridden'
             ELSE 'billed' END AS outcome
    FROM lines
), expected AS (
    SELECT feed, unnest(['incomplete', 'bad_date', 'superseded', 'overridden', 'billed']) AS outcome
    FROM (VALUES (1), (2)) feeds(feed)
)
SELECT feed, outcome, count(amount) AS n_lines,
    if(outcome IN ('incomplete', 'bad_date'), NULL, coalesce(sum(amount), 0)) AS total_amount
FROM expected LEFT JOIN outcomes USING (feed, outcome)
GROUP BY feed, outcome
