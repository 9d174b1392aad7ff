SELECT measure_id, hospital_id, survey_response_rate_float
FROM stored_fact
WHERE survey_response_rate_float IS NOT NULL
ORDER BY hospital_id NULLS FIRST, measure_id NULLS FIRST, survey_response_rate_float
LIMIT 20
