SELECT 'raw' AS source, avg(rate) AS avg_response_rate, avg(surveys) AS avg_completed_surveys FROM $typed_rows
UNION ALL
SELECT 'fact', avg(survey_response_rate_percent), avg(number_of_completed_surveys) FROM stored_fact
