-- The three best of the states in state_sums, then the mean of all states' rounded rates.
WITH rates AS (SELECT state, $rounded_mean AS rate FROM state_sums),
summary AS (SELECT count(*) AS states, sum(rate::DECIMAL(18, 2)) AS total, count(rate) AS weight FROM rates)
SELECT (row_number() OVER (ORDER BY rate DESC NULLS LAST, state NULLS FIRST))::INTEGER AS row_no,
    state, rate AS avg_survey_response_rate
FROM rates
QUALIFY row_no <= 3
UNION ALL
SELECT (least(states, 3) + 1)::INTEGER, 'All States Average', $rounded_mean FROM summary
