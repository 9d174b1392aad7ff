SELECT provider_id, score, start_day AS measure_start_date, avg(linear_mean) AS mean_value,
    lag(start_day) OVER timeline AS previous_start_date,
    lag(avg(linear_mean)) OVER timeline AS previous_value,
    mean_value - previous_value AS value_change
FROM $typed_rows JOIN $topics ON contains(lower(survey_question), phrase)
WHERE provider_id IS NOT NULL AND start_day IS NOT NULL AND linear_mean > 0
GROUP BY provider_id, score, start_day
WINDOW timeline AS (PARTITION BY provider_id, score ORDER BY start_day)
