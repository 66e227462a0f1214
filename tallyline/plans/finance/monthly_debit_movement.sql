WITH months AS {{client_months}},
shifted AS (SELECT client_code, (month + INTERVAL 1 MONTH)::DATE AS month, debit FROM months),
compared AS (
    SELECT month, coalesce(shifted.debit, 0) AS earlier, coalesce(months.debit, 0) AS later
    FROM months FULL JOIN shifted USING (client_code, month)
)
SELECT month,
    sum(earlier)::BIGINT AS previous_debit,
    sum(if(earlier = 0, later, 0))::BIGINT AS gained,
    sum(if(later = 0, -earlier, 0))::BIGINT AS lost,
    sum(if(earlier <> 0 AND later <> 0, greatest(later - earlier, 0), 0))::BIGINT AS grown,
    sum(if(earlier <> 0 AND later <> 0, least(later - earlier, 0), 0))::BIGINT AS shrunk,
    sum(later)::BIGINT AS debit
FROM compared
WHERE month IN (SELECT month FROM months)
GROUP BY month
