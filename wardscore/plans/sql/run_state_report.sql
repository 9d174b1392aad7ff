SELECT state, fact_rows, rated_rows, $rounded_mean AS avg_survey_response_rate
FROM (
    SELECT state, count(*) AS fact_rows, count(rate * surveys) AS rated_rows,
        sum(rate::DECIMAL(20, 9) * surveys) AS total, sum(surveys) FILTER (rate IS NOT NULL) AS weight
    FROM $typed_rows
    GROUP BY state
)
