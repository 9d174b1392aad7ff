WITH group_rows AS (
    SELECT hospital_id, hospital_name, zip_code, state, value, scores,
        CASE WHEN row_number() OVER (
            PARTITION BY hospital_id, zip_code, state, measure_start_date, measure_end_date
            ORDER BY m.measure_id IS NULL, r.surveys DESC NULLS LAST
        ) = 1 AND m.measure_id IS NOT NULL THEN r.surveys END AS surveys
    FROM $scored_rows AS r LEFT JOIN stored_measure AS m USING (measure_id)
    WHERE value > 0
)
SELECT * FROM $ten_scores
