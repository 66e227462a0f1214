-- Each receipt's best kept line within each feed.
SELECT * FROM {{kept_lines}}
QUALIFY row_number() OVER (PARTITION BY feed, stt ORDER BY date DESC, line_id DESC) = 1
