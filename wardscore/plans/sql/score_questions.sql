SELECT DISTINCT survey_question
FROM stored_survey
WHERE regexp_matches(lower(survey_question), 'star rating|linear mean')
