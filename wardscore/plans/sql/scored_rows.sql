-- The fact rows with a linear mean whose hospital, place and question are known, with the topics they are of.
SELECT hospital_id, measure_id, hospital_name, zip_code, state, survey_question,
    linear_mean_value::DECIMAL(20, 9) AS value, number_of_completed_surveys AS surveys,
    (SELECT list(score) FROM $topics WHERE contains(lower(survey_question), phrase)) AS scores
FROM stored_fact
JOIN stored_geography USING (country_id)
JOIN stored_hospital USING (hospital_id)
JOIN stored_survey USING (survey_id)
WHERE linear_mean_value IS NOT NULL
