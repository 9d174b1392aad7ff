WITH answers AS (
    SELECT provider_id, state, source_measure_id, end_day AS measure_end_date,
        max(answer) AS answer_percent, max(surveys) AS completed_surveys
    FROM $typed_rows
    WHERE provider_id IS NOT NULL AND source_measure_id IS NOT NULL AND end_day IS NOT NULL
        AND answer BETWEEN 0 AND 100 AND surveys > 0
    GROUP BY provider_id, state, source_measure_id, end_day
),
compared AS (
    SELECT *,
        sum(answer_percent * completed_surveys) OVER in_state / sum(completed_surveys) OVER in_state AS state_percent,
        sum(answer_percent * completed_surveys) OVER nation / sum(completed_surveys) OVER nation AS national_percent
    FROM answers
    WINDOW in_state AS (PARTITION BY source_measure_id, measure_end_date, state),
        nation AS (PARTITION BY source_measure_id, measure_end_date)
)
SELECT *, answer_percent - state_percent AS state_gap FROM compared
