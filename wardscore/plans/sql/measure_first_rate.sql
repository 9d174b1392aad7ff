SELECT m.* EXCLUDE (survey_response_rate_float), min(f.survey_response_rate_float) AS survey_response_rate_float
FROM stored_measure AS m LEFT JOIN stored_fact AS f USING (measure_id)
GROUP BY ALL
