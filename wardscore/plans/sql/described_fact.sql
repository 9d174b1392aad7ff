-- The typed fact of the keyed rows in fact_rows, with one attribute of each dimension.
SELECT country_id, hospital_id, measure_id, survey_id,
    surveys AS number_of_completed_surveys, number_of_completed_surveys_footnote,
    rate AS survey_response_rate_percent, survey_response_rate_percent_footnote,
    linear_mean AS linear_mean_value, answer AS answer_percent, stars AS patient_survey_star_rating,
    state, provider_id, source_measure_id, survey_question
FROM fact_rows
