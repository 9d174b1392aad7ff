WITH group_rows AS (SELECT * EXCLUDE (measure_id, survey_question) FROM $scored_rows WHERE value > 0)
SELECT * FROM $ten_scores
