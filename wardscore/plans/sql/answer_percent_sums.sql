WITH answers AS (
    SELECT provider_id, end_day, source_measure_id, max(answer)::DECIMAL(21, 12) AS answer
    FROM $typed_rows AS r
    WHERE provider_id IS NOT NULL AND end_day IS NOT NULL AND r.answer IS NOT NULL
        AND regexp_full_match(source_measure_id, '(?s).*_P\d')
    GROUP BY ALL
)
SELECT provider_id, end_day AS measure_end_date, source_measure_id[:-4] AS question_code,
    count(*) AS answers, sum(answer)::DOUBLE AS percent_total
FROM answers
GROUP BY ALL
HAVING sum(answer) NOT BETWEEN 99 AND 101
