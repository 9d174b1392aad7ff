WITH periods AS (
    SELECT hospital_id, max(number_of_completed_surveys) AS once,
        sum(number_of_completed_surveys) FILTER (linear_mean_value > 0) AS summed
    FROM stored_fact JOIN stored_measure USING (measure_id)
    WHERE hospital_id IS NOT NULL
    GROUP BY hospital_id, measure_start_date, measure_end_date
)
SELECT hospital_id,
    coalesce(sum(once), 0)::BIGINT AS completed_surveys,
    coalesce(sum(summed), 0)::BIGINT AS summed_over_rows,
    completed_surveys < 100 AS low_response,
    low_response AND summed_over_rows >= 100 AS slips_through
FROM periods
GROUP BY hospital_id
