-- The records of the accepted files that cleaning keeps.
WITH sent AS {{file_records}}
SELECT * FROM {{inspection}} WHERE rejection IS NULL
