-- Every feed line, cleaned, with the reason for its rejection if there is one.
WITH sent AS {{raw_lines}}
SELECT * FROM {{inspection}}
