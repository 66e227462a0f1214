WITH unmatched AS (
    SELECT * FROM {{current_lines}} QUALIFY count(*) OVER (PARTITION BY stt) = 1
), pairs AS (
    SELECT o.stt AS a, b.stt AS b, date, client_code,
        o.amount AS override_amount, b.amount AS base_amount
    FROM unmatched o JOIN unmatched b USING (date, client_code)
    -- DuckDB counts edits in bytes, and one character has at most four.
    WHERE o.feed = 2 AND b.feed = 1 AND levenshtein(o.stt, b.stt) <= 4
)
SELECT * RENAME (a AS override_stt, b AS base_stt)
FROM pairs
WHERE list_bool_or(list_transform(range(greatest(length(a), length(b))), lambda i:
    left(a, i) = left(b, i) AND (
        (length(a) = length(b) AND substr(a, i + 2) = substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2)
        OR substr(a, i + 2) = substr(b, i + 1))))
