-- The typed raw rows with the ids of their four members.
SELECT *,
    dense_rank() OVER (ORDER BY state NULLS FIRST, city NULLS FIRST, zip NULLS FIRST) AS country_id,
    dense_rank() OVER (
        ORDER BY provider_id NULLS FIRST, hospital_name NULLS FIRST, location NULLS FIRST,
            state NULLS FIRST, city NULLS FIRST, zip NULLS FIRST
    ) AS hospital_id,
    dense_rank() OVER (
        ORDER BY source_measure_id NULLS FIRST, start_day NULLS FIRST, end_day NULLS FIRST
    ) AS measure_id,
    dense_rank() OVER (
        ORDER BY survey_question NULLS FIRST, answer_description NULLS FIRST,
            patient_survey_star_rating_footnote NULLS FIRST
    ) AS survey_id
FROM $typed_rows
