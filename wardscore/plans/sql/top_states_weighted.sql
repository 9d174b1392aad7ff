WITH state_sums AS (
    SELECT state, sum(survey_response_rate_percent::DECIMAL(20, 9) * number_of_completed_surveys) AS total,
        sum(number_of_completed_surveys) AS weight
    FROM stored_fact JOIN stored_geography USING (country_id)
    WHERE survey_response_rate_percent + number_of_completed_surveys IS NOT NULL
    GROUP BY state
)
SELECT * FROM $ranked_states
