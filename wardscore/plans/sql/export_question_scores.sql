WITH group_rows AS (
    SELECT * EXCLUDE (measure_id, state) FROM $scored_rows WHERE contains(lower(survey_question), 'linear mean score')
)
SELECT * FROM $ten_scores
