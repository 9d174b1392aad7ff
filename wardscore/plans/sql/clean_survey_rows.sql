SELECT
    * EXCLUDE (surveys, stars, rate, linear_mean, answer, start_day, end_day, zip) REPLACE (
        zip AS zip_code,
        stars AS patient_survey_star_rating,
        answer AS answer_percent,
        linear_mean AS linear_mean_value,
        surveys AS number_of_completed_surveys,
        rate AS survey_response_rate_percent,
        start_day AS measure_start_date,
        end_day AS measure_end_date
    ),
    surveys < 100 AS low_response,
    list_contains([
        surveys IS NULL AND t.number_of_completed_surveys NOT IN ('Not Available', 'Not Applicable'),
        stars IS NULL AND t.patient_survey_star_rating NOT IN ('Not Available', 'Not Applicable'),
        rate IS NULL AND t.survey_response_rate_percent NOT IN ('Not Available', 'Not Applicable'),
        linear_mean IS NULL AND t.linear_mean_value NOT IN ('Not Available', 'Not Applicable'),
        answer IS NULL AND t.answer_percent NOT IN ('Not Available', 'Not Applicable'),
        start_day IS NULL AND t.measure_start_date NOT IN ('Not Available', 'Not Applicable'),
        end_day IS NULL AND t.measure_end_date NOT IN ('Not Available', 'Not Applicable')
    ], true) AS has_invalid
FROM $typed_rows AS t
