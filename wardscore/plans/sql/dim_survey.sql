SELECT DISTINCT survey_id, survey_question, answer_description, patient_survey_star_rating_footnote
FROM $keyed_rows
