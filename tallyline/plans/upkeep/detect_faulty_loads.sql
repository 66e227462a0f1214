WITH loads AS (
    SELECT feed, staged_at::DATE AS staged_on, count(*) AS n_rows,
        geomean(abs(nullif(amount, 0))) AS typical_amount
    FROM {{staged_rows}}
    GROUP BY ALL
), feeds AS (
    SELECT feed, median(typical_amount) AS usual_amount FROM loads GROUP BY feed
)
SELECT *,
    coalesce(typical_amount > 5 * usual_amount OR 5 * typical_amount < usual_amount, false)
        AS suspect
FROM loads
JOIN feeds USING (feed)
