SELECT measure_id, avg(survey_response_rate_percent) AS avg_response_rate
FROM stored_fact
GROUP BY ALL
