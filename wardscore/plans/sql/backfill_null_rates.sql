SELECT country_id, hospital_id, measure_id, survey_id, f.survey_response_rate_float AS old_rate,
    coalesce(
        f.survey_response_rate_float,
        (SELECT min(rate) FROM $provider_rates AS p WHERE p.provider_number = f.provider_number)
    ) AS survey_response_rate_float
FROM $provider_facts AS f
