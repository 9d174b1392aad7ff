WITH model_rows AS (
    PIVOT (SELECT provider_id, measure_start_date, true AS training, score, mean_value FROM $score_change_by_period)
    ON score IN (nurse_score, doctor_score, staff_score, clean_score, quiet_score, overall_score) USING max(mean_value)
)
SELECT provider_id, count(*) AS periods,
    count(*) FILTER (performance_diff > 2) AS overperforming,
    count(*) FILTER (performance_diff < -2) AS underperforming,
    count(*) FILTER (abs(performance_diff) <= 2) AS as_expected,
    avg(performance_diff) AS mean_diff,
    count(*) >= 2 AND (min(performance_diff) > 2 OR max(performance_diff) < -2) AS is_persistent
FROM $labelled_rows
GROUP BY provider_id
