SELECT column_name, count(*) FILTER (is_row) AS total_rows, count(value) AS non_null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT true AS is_row, * FROM stored_fact UNION ALL BY NAME SELECT false AS is_row)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        number_of_completed_surveys, survey_response_rate_percent, linear_mean_value,
        answer_percent, patient_survey_star_rating, survey_response_rate_float
    )
)
GROUP BY column_name
