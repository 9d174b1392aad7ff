SELECT country_id, hospital_id, measure_id, survey_id,
    number_of_completed_surveys, number_of_completed_surveys_footnote,
    survey_response_rate_percent, survey_response_rate_percent_footnote,
    linear_mean_value, answer_percent, patient_survey_star_rating,
    state, provider_id, source_measure_id, survey_question
FROM $keyed_rows
