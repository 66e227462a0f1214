-- The feed lines that cleaning keeps.
SELECT * FROM {{inspected_lines}} WHERE rejection IS NULL
