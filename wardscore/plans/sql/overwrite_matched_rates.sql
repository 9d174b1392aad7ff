SELECT country_id, hospital_id, measure_id, survey_id, f.survey_response_rate_float AS old_rate,
    coalesce(p.rate, f.survey_response_rate_float) AS survey_response_rate_float
FROM $provider_facts AS f LEFT JOIN $provider_rates AS p USING (provider_id)
