WITH resolved AS (
    SELECT
        (SELECT min(country_id) FROM stored_geography AS g
            WHERE g.state = r.state AND g.city = r.city AND g.zip_code = r.zip) AS country_id,
        (SELECT min(hospital_id) FROM stored_hospital AS h WHERE h.provider_id = r.provider_id) AS hospital_id,
        (SELECT min(measure_id) FROM stored_measure AS m
            WHERE m.source_measure_id = r.source_measure_id
                AND m.measure_start_date = r.start_day AND m.measure_end_date = r.end_day) AS measure_id,
        (SELECT min(survey_id) FROM stored_survey AS s
            WHERE s.survey_question = r.survey_question AND s.answer_description = r.answer_description
                AND s.patient_survey_star_rating_footnote IS NOT DISTINCT FROM r.patient_survey_star_rating_footnote
        ) AS survey_id,
        surveys, number_of_completed_surveys_footnote, rate, survey_response_rate_percent_footnote,
        linear_mean, answer, stars
    FROM $typed_rows AS r
),
incoming AS (SELECT * FROM resolved WHERE hospital_id IS NOT NULL AND measure_id IS NOT NULL)
SELECT * EXCLUDE (survey_response_rate_float), 'kept' AS origin
FROM stored_fact ANTI JOIN incoming USING (hospital_id, measure_id)
UNION ALL
SELECT *, 'updated' FROM incoming SEMI JOIN stored_fact USING (hospital_id, measure_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN stored_fact USING (hospital_id, measure_id)
