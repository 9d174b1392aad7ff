SELECT provider_id, source_measure_id, survey_response_rate_percent, rate AS survey_response_rate_float
FROM $typed_rows
WHERE survey_response_rate_percent <> 'Not Available'
