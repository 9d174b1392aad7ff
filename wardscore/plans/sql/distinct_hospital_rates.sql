SELECT
    row_number() OVER (
        ORDER BY hospital_id NULLS FIRST, measure_id NULLS FIRST, survey_response_rate_float NULLS FIRST
    ) AS row_no,
    *
FROM (SELECT DISTINCT hospital_id, measure_id, survey_response_rate_float FROM stored_fact)
