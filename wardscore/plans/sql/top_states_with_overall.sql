WITH state_sums AS (
    SELECT state, sum(survey_response_rate_percent::DECIMAL(20, 9)) AS total, count(*) AS weight
    FROM stored_fact JOIN stored_geography USING (country_id)
    WHERE survey_response_rate_percent IS NOT NULL
    GROUP BY state
)
SELECT * FROM $ranked_states
