SELECT provider_id, end_day AS measure_end_date,
    count(*) AS row_count,
    count(*) - count(DISTINCT r) AS exact_repeats,
    count(DISTINCT source_measure_id) AS measures,
    count(DISTINCT number_of_completed_surveys) AS count_texts,
    count(DISTINCT survey_response_rate_percent) AS rate_texts,
    row_count = 50 AND measures = 50 AND count_texts <= 1 AND rate_texts <= 1 AS is_consistent
FROM $typed_rows AS r
GROUP BY provider_id, end_day
