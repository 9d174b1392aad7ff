SELECT number_of_completed_surveys, count(*) AS row_count
FROM survey_raw
GROUP BY ALL
