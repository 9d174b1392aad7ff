WITH rates AS (
    SELECT zip, hospital_name, source_measure_id, survey_question, min(rate) AS rate FROM $typed_rows GROUP BY ALL
)
SELECT f.country_id, f.hospital_id, f.measure_id, f.survey_id, f.survey_response_rate_float AS old_rate,
    coalesce(f.survey_response_rate_float, r.rate) AS survey_response_rate_float
FROM stored_fact AS f
LEFT JOIN stored_geography AS g USING (country_id)
LEFT JOIN stored_hospital AS h USING (hospital_id)
LEFT JOIN stored_measure AS m USING (measure_id)
LEFT JOIN stored_survey AS s USING (survey_id)
LEFT JOIN rates AS r ON r.zip = g.zip_code AND r.hospital_name = h.hospital_name
    AND r.source_measure_id = m.source_measure_id AND r.survey_question = s.survey_question
