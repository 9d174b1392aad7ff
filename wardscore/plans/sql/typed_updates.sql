WITH survey_raw AS (SELECT * FROM survey_updates)
SELECT * FROM $typed_rows
