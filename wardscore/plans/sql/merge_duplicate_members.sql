WITH places AS (
    SELECT country_id, min(country_id) OVER (PARTITION BY country_name, state, city, zip_code) AS kept_id
    FROM stored_geography
),
members (table_name, retired_id, kept_id) AS (
    SELECT 'stored_geography', * FROM places
    UNION ALL
    SELECT 'stored_hospital', hospital_id,
        min(hospital_id) OVER (PARTITION BY provider_id, coalesce(kept_id, country_id), hospital_name, city, location)
    FROM stored_hospital LEFT JOIN places USING (country_id)
    UNION ALL
    SELECT 'stored_measure', measure_id,
        min(measure_id) OVER (PARTITION BY source_measure_id, measure_start_date, measure_end_date)
    FROM stored_measure
    UNION ALL
    SELECT 'stored_survey', survey_id,
        min(survey_id) OVER (PARTITION BY survey_question, answer_description, patient_survey_star_rating_footnote)
    FROM stored_survey
)
SELECT * FROM members WHERE retired_id <> kept_id
