WITH kept AS {{kept_lines}}, bases AS (
    SELECT * FROM kept WHERE feed = 1
    QUALIFY row_number() OVER (PARTITION BY stt, received_at ORDER BY line_id DESC) = 1
), overrides AS (
    SELECT *, received_at + INTERVAL 1 DAY AS until FROM kept WHERE feed = 2
), matches AS (
    SELECT o.line_id, b.line_id AS base_line_id,
        o.amount::DECIMAL(38, 6) - b.amount AS amount_change,
        date_sub('second', b.received_at, o.received_at) AS delay_seconds
    FROM overrides o
    ASOF JOIN bases b ON o.stt = b.stt AND o.until >= b.received_at
    WHERE b.received_at >= o.received_at - INTERVAL 7 DAY
)
SELECT line_id, stt, amount, base_line_id, amount_change, delay_seconds
FROM overrides
LEFT JOIN matches USING (line_id)
