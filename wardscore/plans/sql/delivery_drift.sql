WITH loaded AS $typed_rows,
delivered AS (WITH survey_raw AS $loaded_records SELECT * FROM $typed_rows),
sides AS (
    SELECT source_measure_id, coalesce(linear_mean, answer, stars) AS value, false AS is_new
    FROM loaded WHERE end_day = (SELECT max(end_day) FROM loaded)
    UNION ALL
    SELECT source_measure_id, coalesce(linear_mean, answer, stars), true FROM delivered
),
shares AS (
    SELECT *,
        count_if(is_new) OVER so_far / nullif(count_if(is_new) OVER measure, 0)
            - count_if(NOT is_new) OVER so_far / nullif(count_if(NOT is_new) OVER measure, 0) AS gap
    FROM sides
    WHERE source_measure_id IS NOT NULL AND value IS NOT NULL
    WINDOW measure AS (PARTITION BY source_measure_id), so_far AS (PARTITION BY source_measure_id ORDER BY value)
)
SELECT source_measure_id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
    avg(value) FILTER (NOT is_new) AS old_mean, avg(value) FILTER (is_new) AS new_mean, max(abs(gap)) AS distance
FROM shares
GROUP BY source_measure_id
