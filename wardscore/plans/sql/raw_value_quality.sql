WITH typed AS $typed_rows,
cells (state, column_name, text, is_valid) AS (
    SELECT state, 'number_of_completed_surveys', number_of_completed_surveys, surveys >= 0 FROM typed
    UNION ALL
    SELECT state, 'patient_survey_star_rating', patient_survey_star_rating, stars BETWEEN 1 AND 5 FROM typed
    UNION ALL
    SELECT state, 'survey_response_rate_percent', survey_response_rate_percent, rate BETWEEN 0 AND 100 FROM typed
    UNION ALL
    SELECT state, 'linear_mean_value', linear_mean_value, linear_mean BETWEEN 0 AND 100 FROM typed
    UNION ALL
    SELECT state, 'answer_percent', answer_percent, answer BETWEEN 0 AND 100 FROM typed
)
SELECT state, column_name,
    count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (text = 'Not Available') AS not_available,
    count(*) FILTER (text = 'Not Applicable') AS not_applicable,
    count(*) FILTER (text NOT IN ('Not Available', 'Not Applicable') AND is_valid IS NULL) AS unreadable,
    count(*) FILTER (NOT is_valid) AS out_of_range,
    count(*) FILTER (is_valid) AS valid_rows
FROM cells
GROUP BY ALL
