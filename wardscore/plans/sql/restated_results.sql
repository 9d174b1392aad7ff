WITH held AS (
    SELECT provider_id, measure_start_date AS start_day, measure_end_date AS end_day, source_measure_id,
        max(coalesce(linear_mean_value, answer_percent, patient_survey_star_rating)) AS stored_value
    FROM stored_fact JOIN stored_hospital USING (hospital_id) JOIN stored_measure USING (measure_id)
    WHERE source_measure_id IS NOT NULL
    GROUP BY ALL
),
sent AS (
    SELECT provider_id, start_day, end_day, source_measure_id, max(coalesce(linear_mean, answer, stars)) AS raw_value
    FROM $typed_rows
    WHERE source_measure_id IS NOT NULL
    GROUP BY ALL
)
SELECT provider_id, start_day AS measure_start_date, end_day AS measure_end_date, source_measure_id,
    CASE
        WHEN h.provider_id IS NULL THEN 'added'
        WHEN s.provider_id IS NULL THEN 'withdrawn'
        WHEN stored_value IS DISTINCT FROM raw_value THEN 'revised'
    END AS change_kind,
    stored_value, raw_value
FROM (FROM held SEMI JOIN sent USING (provider_id, start_day, end_day)) AS h
FULL JOIN (FROM sent SEMI JOIN held USING (provider_id, start_day, end_day)) AS s
    USING (provider_id, start_day, end_day, source_measure_id)
WHERE change_kind IS NOT NULL
