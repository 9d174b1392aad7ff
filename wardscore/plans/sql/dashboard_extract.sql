SELECT hospital_id, provider_id, hospital_name, state, g.city, zip_code,
    source_measure_id, measure_start_date, measure_end_date, survey_question, answer_description,
    number_of_completed_surveys, survey_response_rate_percent, linear_mean_value, answer_percent,
    patient_survey_star_rating
FROM stored_fact
JOIN stored_geography AS g USING (country_id)
JOIN stored_hospital USING (hospital_id)
JOIN stored_measure USING (measure_id)
JOIN stored_survey USING (survey_id)
