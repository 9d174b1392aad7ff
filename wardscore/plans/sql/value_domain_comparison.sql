SELECT column_name, numeric_value, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS fact_rows
FROM (
    SELECT false AS is_raw, patient_survey_star_rating, linear_mean_value, survey_response_rate_percent FROM stored_fact
    UNION ALL
    SELECT true, stars, linear_mean, rate FROM $typed_rows
)
UNPIVOT INCLUDE NULLS (
    numeric_value FOR column_name IN (patient_survey_star_rating, linear_mean_value, survey_response_rate_percent)
)
GROUP BY ALL
