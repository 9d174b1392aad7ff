SELECT CASE WHEN grouping(measure_id) = 1 THEN 'hospital' ELSE 'measure' END AS grain,
    coalesce(hospital_id, measure_id) AS member_id,
    count(DISTINCT survey_response_rate_percent) AS distinct_rates
FROM stored_fact
GROUP BY GROUPING SETS ((hospital_id), (measure_id))
