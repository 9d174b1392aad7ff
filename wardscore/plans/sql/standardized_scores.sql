SELECT hospital_id, score, value AS score_value,
    CASE WHEN min(value) OVER nation < max(value) OVER nation
        THEN (value - avg(value) OVER nation) / stddev_samp(value) OVER nation END AS national_z,
    CASE WHEN min(value) OVER own_state < max(value) OVER own_state
        THEN (value - avg(value) OVER own_state) / stddev_samp(value) OVER own_state END AS state_z,
    coalesce(abs(national_z) > 3, false) AS is_outlier
FROM $long_scores
WHERE value IS NOT NULL
WINDOW nation AS (PARTITION BY score), own_state AS (PARTITION BY score, state)
