SELECT survey_response_rate_percent, count(DISTINCT source_measure_id) AS measure_count
FROM survey_raw
GROUP BY ALL
