SELECT country_id, hospital_id, measure_id, survey_id
FROM stored_fact
WHERE survey_response_rate_float IS NULL AND (SELECT count(*) FROM $available_rate_rows) > 0
