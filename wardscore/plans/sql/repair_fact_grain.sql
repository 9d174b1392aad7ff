WITH mended AS (
    SELECT country_id, hospital_id, measure_id, survey_id,
        nullif(number_of_completed_surveys, 0) AS surveys, nullif(survey_response_rate_percent, 0) AS rate,
        nullif(linear_mean_value, 0) AS mean,
        if(answer_percent = 0 AND number_of_completed_surveys = 0, NULL, answer_percent) AS answer,
        nullif(patient_survey_star_rating, 0) AS stars
    FROM stored_fact
    SEMI JOIN stored_geography USING (country_id) SEMI JOIN stored_hospital USING (hospital_id)
    SEMI JOIN stored_measure USING (measure_id) SEMI JOIN stored_survey USING (survey_id)
)
SELECT country_id, hospital_id, measure_id, survey_id, surveys AS number_of_completed_surveys,
    rate AS survey_response_rate_percent, mean AS linear_mean_value, answer AS answer_percent,
    stars AS patient_survey_star_rating, count(*) OVER result AS source_rows,
    greatest(
        count(DISTINCT surveys) OVER result, count(DISTINCT rate) OVER result, count(DISTINCT mean) OVER result,
        count(DISTINCT answer) OVER result, count(DISTINCT stars) OVER result
    ) > 1 AS has_conflict
FROM mended
WINDOW result AS (PARTITION BY hospital_id, measure_id)
QUALIFY row_number() OVER (
    PARTITION BY hospital_id, measure_id
    ORDER BY list_count([surveys, rate, mean, answer, stars]) DESC,
        surveys DESC, rate DESC, mean DESC, answer DESC, stars DESC, country_id, survey_id
) = 1
